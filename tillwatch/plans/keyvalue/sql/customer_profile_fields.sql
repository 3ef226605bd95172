-- uses: silver_transactions
SELECT 'customer:' || customer_id AS key, country, segment, email,
       count(transaction_id) AS tx_count, sum(amount)::DOUBLE AS total_amount,
       sum(is_fraud)::BIGINT AS fraud_transactions,
       first(device_id ORDER BY event_ts DESC, transaction_id DESC) AS last_device,
       strftime(max(event_ts), '%Y-%m-%d %H:%M:%S') AS last_seen
FROM silver_customers
LEFT JOIN silver_transactions USING (customer_id)
GROUP BY customer_id, country, segment, email
