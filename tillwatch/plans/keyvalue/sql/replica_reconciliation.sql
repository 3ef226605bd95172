WITH winners AS (
    SELECT * FROM replica_entries
    QUALIFY row_number() OVER (
        PARTITION BY entry_key
        ORDER BY entry_version DESC, replica_name, entry_value DESC NULLS LAST
    ) = 1
)
SELECT entry_key, w.entry_version, w.entry_value,
       (count(DISTINCT e.replica_name) FILTER (
           e.entry_version = w.entry_version AND e.entry_value IS NOT DISTINCT FROM w.entry_value
       ))::INTEGER AS current_replicas,
       (count(DISTINCT e.replica_name) - current_replicas)::INTEGER AS stale_replicas,
       ((SELECT count(DISTINCT replica_name) FROM replica_entries)
        - count(DISTINCT e.replica_name))::INTEGER AS missing_replicas
FROM winners w
JOIN replica_entries e USING (entry_key)
GROUP BY entry_key, w.entry_version, w.entry_value
