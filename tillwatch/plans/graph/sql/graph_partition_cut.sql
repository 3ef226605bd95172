-- uses: graph_components
WITH placed AS (
    SELECT id, strategy, ('0x' || md5(text)[:8])::BIGINT % 4 AS machine
    FROM (SELECT id, 'by_hash' AS strategy, id AS text FROM graph_components
          UNION ALL SELECT id, 'by_component', component FROM graph_components)
), cut AS (
    SELECT a.strategy, a.machine
    FROM device_edges
    JOIN placed a ON a.id = src
    JOIN placed b ON b.id = dst AND b.strategy = a.strategy AND b.machine <> a.machine
)
SELECT s.strategy, m.machine::INTEGER AS machine,
       (SELECT count(*) FROM placed p WHERE p.strategy = s.strategy AND p.machine = m.machine)
           AS node_count,
       (SELECT count(*) FROM cut WHERE cut.strategy = s.strategy AND cut.machine = m.machine)
           AS cut_edges,
       100 * (SELECT count(*) FROM cut WHERE cut.strategy = s.strategy)
           / (SELECT nullif(count(*), 0) FROM device_edges) AS cut_pct
FROM (VALUES ('by_hash'), ('by_component')) AS s (strategy), range(4) AS m (machine)
