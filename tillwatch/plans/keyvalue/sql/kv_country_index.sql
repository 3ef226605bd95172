-- uses: silver_customers
SELECT 'customer:' || customer_id AS key, 'country:' || country AS index_key,
       count(*) OVER (PARTITION BY country) AS set_size
FROM silver_customers
WHERE country IS NOT NULL
