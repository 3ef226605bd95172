-- uses: ring_owners
SELECT key, key_hash, (key_hash % 4)::INTEGER AS modulo_node, node AS ring_node,
       count(*) OVER (PARTITION BY key_hash % 4) AS modulo_load,
       count(*) OVER (PARTITION BY node) AS ring_load
FROM ring_owners
WHERE nodes = 4 AND vnodes = 100
