-- uses: customer_states
WITH ends AS (
    SELECT customer_id, last(state ORDER BY commit_version) AS latest,
           first(state) FILTER (commit_version = (SELECT min(commit_version) FROM customer_edits))
               AS earliest
    FROM customer_states
    GROUP BY customer_id
    HAVING latest IS DISTINCT FROM earliest
)
SELECT if(earliest IS NULL, 'insert', 'update_postimage') AS change_type, customer_id, latest.*
FROM ends WHERE latest IS NOT NULL
UNION ALL
SELECT if(latest IS NULL, 'delete', 'update_preimage'), customer_id, earliest.*
FROM ends WHERE earliest IS NOT NULL
