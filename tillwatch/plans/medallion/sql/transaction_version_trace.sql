-- uses: current_transaction_versions
SELECT transaction_id_typed AS transaction_id, versions, valid_versions, batches,
       source_batch_id AS current_batch_id, updated_at_typed AS current_updated_at,
       amount_typed AS current_amount, quality_reason AS current_reason
FROM current_transaction_versions
JOIN (
    SELECT transaction_id_typed, count(*) AS versions,
           count(*) FILTER (quality_reason IS NULL) AS valid_versions,
           count(DISTINCT source_batch_id) AS batches
    FROM transaction_quality
    GROUP BY ALL
) USING (transaction_id_typed)
WHERE versions > 1
