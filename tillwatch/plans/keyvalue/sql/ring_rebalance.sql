-- uses: ring_owners
SELECT nodes_before, nodes_after, vnodes, sum(keys)::BIGINT AS key_count,
       100 * sum(modulo_moves) / nullif(sum(keys), 0) AS moved_modulo_pct,
       100 * sum(ring_moves) / nullif(sum(keys), 0) AS moved_ring_pct,
       100 * max(keys) / nullif(sum(keys), 0) AS max_ring_load_pct
FROM (
    SELECT nodes_before, nodes_after, e.vnodes, later.node, count(later.key) AS keys,
           count(*) FILTER (later.key_hash % nodes_before <> later.key_hash % nodes_after)
               AS modulo_moves,
           count(*) FILTER (later.node <> earlier.node) AS ring_moves
    FROM (VALUES (4, 5, 1), (4, 5, 10), (4, 5, 100), (10, 11, 100))
        AS e (nodes_before, nodes_after, vnodes)
    LEFT JOIN ring_owners earlier ON earlier.nodes = nodes_before AND earlier.vnodes = e.vnodes
    LEFT JOIN ring_owners later
        ON later.nodes = nodes_after AND later.vnodes = e.vnodes AND later.key = earlier.key
    GROUP BY ALL
)
GROUP BY ALL
