-- uses: device_graph
-- Every node's label after each iteration, up to the first iteration that changes nothing.
WITH RECURSIVE neighbourhoods (node, member) AS (
    SELECT src, dst FROM device_edges
    UNION ALL SELECT dst, src FROM device_edges
    UNION ALL SELECT id, id FROM device_graph
), labels (iteration, id, label, changed) AS (
    SELECT 0, id, id, true FROM device_graph
    UNION ALL
    SELECT iteration + 1, node, min(label), min(label) < min(label) FILTER (member = node)
    FROM (SELECT * FROM labels QUALIFY bool_or(changed) OVER ())
    JOIN neighbourhoods ON member = id
    GROUP BY iteration, node
)
SELECT * FROM labels
