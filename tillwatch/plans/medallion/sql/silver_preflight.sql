-- uses: silver_transactions
SELECT *, row_count > 0 AND distinct_keys = row_count AND orphans = 0 AS passed
FROM (
    SELECT 'silver_customers' AS table_name, count(*) AS row_count,
           count(DISTINCT customer_id) AS distinct_keys, 0::BIGINT AS orphans
    FROM silver_customers
    UNION ALL
    SELECT 'silver_products', count(*), count(DISTINCT product_id), 0 FROM silver_products
    UNION ALL
    SELECT 'silver_transactions', count(*), count(DISTINCT transaction_id),
           count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM silver_customers)
                            OR product_id NOT IN (SELECT product_id FROM silver_products))
    FROM silver_transactions
)
