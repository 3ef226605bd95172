-- uses: silver_transactions
-- Quotients are rounded half up in integers, because DuckDB divides decimals as doubles.
SELECT event_ts::DATE AS sale_date, country, category, payment_channel,
       count(*) AS transaction_count, count(DISTINCT customer_id) AS unique_customers,
       sum(amount)::DECIMAL(18, 2) AS total_amount,
       (((sum(amount) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2)
           AS average_amount,
       sum(is_fraud)::BIGINT AS fraud_transactions,
       ((sum(is_fraud)::BIGINT * 20000 + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(8, 4)
           AS fraud_rate
FROM silver_transactions
JOIN silver_customers USING (customer_id)
JOIN silver_products USING (product_id)
GROUP BY ALL
