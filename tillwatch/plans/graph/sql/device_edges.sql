-- uses: silver_transactions
SELECT 'c:' || customer_id AS src, 'd:' || device_id AS dst, count(*) AS tx_count
FROM silver_transactions
WHERE device_id IS NOT NULL
GROUP BY ALL
