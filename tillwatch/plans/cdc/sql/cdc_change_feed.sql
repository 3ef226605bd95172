-- uses: customer_states
WITH changed AS (
    SELECT *, lag(state) OVER (PARTITION BY customer_id ORDER BY commit_version) AS earlier
    FROM customer_states
    QUALIFY state IS DISTINCT FROM earlier
)
SELECT commit_version, if(earlier IS NULL, 'insert', 'update_postimage') AS change_type,
       customer_id, state.*
FROM changed WHERE state IS NOT NULL
UNION ALL
SELECT commit_version, if(state IS NULL, 'delete', 'update_preimage'), customer_id, earlier.*
FROM changed WHERE earlier IS NOT NULL
