-- uses: silver_transactions
SELECT event_ts::DATE AS sale_date, count(*) AS transaction_count,
       sum(amount)::DECIMAL(18, 2) AS total_amount,
       (((sum(amount) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2)
           AS average_amount,
       rank() OVER (ORDER BY sum(amount) DESC) = 1 AS is_amount_peak,
       rank() OVER (ORDER BY count(*) DESC) = 1 AS is_count_peak
FROM silver_transactions
GROUP BY sale_date
