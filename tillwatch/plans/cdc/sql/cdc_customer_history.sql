-- uses: cdc_change_feed
SELECT customer_id, commit_version AS from_version,
       (SELECT min(later.commit_version) FROM cdc_change_feed later
        WHERE later.customer_id = c.customer_id AND later.commit_version > c.commit_version)
           AS to_version,
       row_number() OVER (PARTITION BY customer_id ORDER BY commit_version)::INTEGER
           AS state_number,
       country, segment, email
FROM cdc_change_feed c
WHERE change_type IN ('insert', 'update_postimage')
