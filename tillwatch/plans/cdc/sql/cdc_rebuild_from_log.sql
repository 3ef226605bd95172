-- uses: cdc_change_feed
SELECT customer_id, country, segment, email, commit_version AS last_version,
       change_type AS last_change_type
FROM cdc_change_feed
WHERE change_type <> 'update_preimage'
QUALIFY change_type <> 'delete'
    AND commit_version = max(commit_version) OVER (PARTITION BY customer_id)
