-- uses: silver_customers
-- The owner of every profile key on each of the rings that the placement jobs look at.
WITH rings AS (
    SELECT nodes, vnodes,
           list({'at': ('0x' || md5(node || '#' || i)[:8])::BIGINT, 'node': node}).list_sort()
               AS points
    FROM (VALUES (4, 1), (5, 1), (4, 10), (5, 10), (4, 100), (5, 100), (10, 100), (11, 100))
             AS sizes (nodes, vnodes),
         range(nodes) AS n (node), range(vnodes) AS v (i)
    GROUP BY ALL
), keys AS (
    SELECT 'customer:' || customer_id AS key, ('0x' || md5(key)[:8])::BIGINT AS key_hash
    FROM silver_customers
)
SELECT nodes, vnodes, key, key_hash,
       coalesce(list_filter(points, lambda p: p['at'] > key_hash)[1], points[1]).node::INTEGER
           AS node
FROM keys, rings
