-- uses: embedded_purchases
SELECT customer_id AS _id,
       {'country': country, 'segment': segment, 'created_date': created_date::VARCHAR,
        'email': email} AS profile,
       stats, coalesce(transactions, []) AS transactions
FROM silver_customers
LEFT JOIN (
    SELECT _id AS customer_id,
           {'tx_count': count(*), 'total_amount': sum(amount)::DOUBLE,
            'fraud_transactions': sum(is_fraud)::BIGINT} AS stats,
           list(purchase ORDER BY recency) AS transactions
    FROM embedded_purchases
    GROUP BY _id
) USING (customer_id)
