-- uses: transaction_quality
SELECT source_batch_id, physical_rows, physical_rows - count(*) AS repeated_rows,
       count(*) FILTER (quality_reason IS NULL) AS accepted_versions,
       count(quality_reason) AS rejected_versions,
       count(quality_reason) / count(*) AS rejection_rate
FROM transaction_quality
JOIN (
    SELECT source_batch_id, count(*) AS physical_rows FROM received_transactions GROUP BY ALL
) USING (source_batch_id)
GROUP BY source_batch_id, physical_rows
