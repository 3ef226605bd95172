-- uses: silver_quarantine
SELECT source_batch_id, quality_reason, count(*) AS rejects
FROM silver_quarantine
GROUP BY ALL
