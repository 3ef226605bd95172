-- uses: propagated_labels
SELECT iteration, count(*) FILTER (changed) AS changed_nodes
FROM (SELECT iteration, changed FROM propagated_labels UNION ALL SELECT 1, false)
WHERE iteration BETWEEN 1 AND 50
GROUP BY iteration
