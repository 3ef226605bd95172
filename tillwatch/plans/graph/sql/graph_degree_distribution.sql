-- uses: device_graph
SELECT label, degree, count(*) AS node_count FROM device_graph WHERE degree > 0 GROUP BY ALL
