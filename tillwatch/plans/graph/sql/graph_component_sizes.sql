-- uses: graph_components
SELECT component_size, count(DISTINCT component) AS components, min(component) AS first_component
FROM graph_components
GROUP BY component_size
