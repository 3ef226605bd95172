-- uses: stream_classified
SELECT source_batch_id, quality_reason, count(*) AS events,
       sum(count(*) - count(quality_reason)) OVER (PARTITION BY source_batch_id)::BIGINT
           AS batch_valid,
       sum(count(quality_reason)) OVER (PARTITION BY source_batch_id)::BIGINT AS batch_quarantined
FROM stream_classified
GROUP BY source_batch_id, quality_reason
