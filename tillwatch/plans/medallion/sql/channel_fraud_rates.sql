-- uses: silver_transactions
SELECT payment_channel, count(*) AS transaction_count, sum(is_fraud)::BIGINT AS fraud_transactions,
       avg(is_fraud) AS fraud_rate,
       row_number() OVER (ORDER BY avg(is_fraud) DESC, payment_channel)::INTEGER AS rate_rank
FROM silver_transactions
GROUP BY payment_channel
