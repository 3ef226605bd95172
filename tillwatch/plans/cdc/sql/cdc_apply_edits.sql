-- uses: customer_states
SELECT customer_id, state.country AS country, state.segment AS segment, state.email AS email
FROM customer_states
QUALIFY state IS NOT NULL AND commit_version = max(commit_version) OVER (PARTITION BY customer_id)
