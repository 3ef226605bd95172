-- uses: silver_transactions
SELECT customer_id, country, segment, count(*) AS transaction_count,
       sum(amount)::DECIMAL(18, 2) AS total_amount,
       (((sum(amount) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2)
           AS average_amount,
       count(DISTINCT device_id) AS distinct_devices, sum(is_fraud)::BIGINT AS fraud_transactions,
       max(event_ts) AS last_transaction_at,
       CASE WHEN fraud_transactions >= 2 THEN 'high'
            WHEN fraud_transactions = 1 OR average_amount >= 1500 THEN 'medium'
            ELSE 'low' END AS risk_level
FROM silver_transactions
JOIN silver_customers USING (customer_id)
GROUP BY customer_id, country, segment
