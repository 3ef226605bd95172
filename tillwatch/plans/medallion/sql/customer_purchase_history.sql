-- uses: silver_transactions
SELECT transaction_id, customer_id, country, segment, event_ts, amount, payment_channel, device_id,
       category, row_number() OVER (ORDER BY event_ts DESC, transaction_id DESC) AS recency
FROM silver_transactions
JOIN silver_customers USING (customer_id)
JOIN silver_products USING (product_id)
WHERE customer_id = 42
