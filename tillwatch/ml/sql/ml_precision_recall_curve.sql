-- uses: ml_features
SELECT DISTINCT amount AS threshold, count(*) OVER from_the_top AS alerts,
       (sum(chargeback) OVER from_the_top)::BIGINT AS true_alerts,
       true_alerts / alerts AS precision,
       coalesce(true_alerts / nullif(sum(chargeback) OVER (), 0), 0) AS recall
FROM ml_features
WHERE split = 'test'
WINDOW from_the_top AS (ORDER BY amount DESC)
