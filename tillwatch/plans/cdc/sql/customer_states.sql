-- Replays each customer's edits one by one and keeps the state at the end of each commit.
WITH RECURSIVE edits AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY commit_version, edit_id) AS step
    FROM (SELECT DISTINCT * FROM customer_edits)
), replay (customer_id, step, commit_version, state) AS (
    SELECT DISTINCT customer_id, 0::BIGINT, NULL::BIGINT,
           NULL::STRUCT(country VARCHAR, segment VARCHAR, email VARCHAR)
    FROM edits
    UNION ALL
    SELECT e.customer_id, e.step, e.commit_version,
           CASE WHEN edit_type = 'delete' THEN NULL
                WHEN edit_type = 'insert' AND state IS NULL
                    THEN {'country': country, 'segment': segment, 'email': email}
                WHEN edit_type = 'update' AND state IS NOT NULL
                    THEN {'country': coalesce(country, state.country),
                          'segment': coalesce(segment, state.segment),
                          'email': coalesce(email, state.email)}
                ELSE state END
    FROM replay r
    JOIN edits e ON e.customer_id = r.customer_id AND e.step = r.step + 1
)
SELECT customer_id, commit_version, state
FROM replay
WHERE step > 0
QUALIFY step = max(step) OVER (PARTITION BY customer_id, commit_version)
