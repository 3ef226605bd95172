-- uses: embedded_purchases
SELECT _id, (recency - 1) // 1000 AS page,
       {'tx_count': count(*), 'total_amount': sum(amount)::DOUBLE,
        'fraud_transactions': sum(is_fraud)::BIGINT} AS stats,
       list(purchase ORDER BY recency) AS transactions
FROM embedded_purchases
GROUP BY _id, page
