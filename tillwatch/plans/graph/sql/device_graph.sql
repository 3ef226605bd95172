-- uses: device_edges
SELECT 'c:' || customer_id AS id, 'Customer' AS label, country,
       customer_id IN (
           SELECT customer_id FROM silver_transactions GROUP BY ALL HAVING sum(is_fraud) >= 3
       ) AS flagged,
       count(dst) AS degree, coalesce(sum(tx_count), 0)::BIGINT AS tx_count
FROM silver_customers
LEFT JOIN device_edges ON src = 'c:' || customer_id
GROUP BY customer_id, country
UNION ALL
SELECT dst, 'Device', NULL, false, count(*), sum(tx_count)::BIGINT FROM device_edges GROUP BY dst
