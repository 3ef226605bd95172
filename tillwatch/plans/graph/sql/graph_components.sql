-- uses: propagated_labels
SELECT id, min(label) AS component, count(*) OVER (PARTITION BY min(label)) AS component_size
FROM propagated_labels
GROUP BY id
