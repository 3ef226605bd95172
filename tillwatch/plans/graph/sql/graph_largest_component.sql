-- uses: graph_components
SELECT src, dst, component, e.tx_count, country, flagged
FROM graph_components
JOIN device_graph USING (id)
JOIN device_edges e ON src = id
WHERE component = (
    SELECT component FROM graph_components ORDER BY component_size DESC, component LIMIT 1)
