-- uses: cdc_customer_history
SELECT commit_version, count(*) FILTER (change_type = 'insert') AS inserts,
       count(*) FILTER (change_type = 'update_preimage') AS update_preimages,
       count(*) FILTER (change_type = 'update_postimage') AS update_postimages,
       count(*) FILTER (change_type = 'delete') AS deletes,
       (SELECT count(*) FROM cdc_customer_history
        WHERE from_version <= commit_version AND (to_version > commit_version) IS NOT FALSE)
           AS table_rows
FROM (SELECT DISTINCT commit_version FROM customer_edits)
LEFT JOIN cdc_change_feed USING (commit_version)
GROUP BY commit_version
