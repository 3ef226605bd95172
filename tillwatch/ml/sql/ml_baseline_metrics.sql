-- uses: ml_features
-- Average precision is the mean precision at the positives; ROC-AUC follows from their mean rank.
WITH scorers (scorer, threshold) AS (
    VALUES ('never', 0.5::DOUBLE), ('rule', 0.5), ('amount', 1750)
),
scored AS (
    SELECT scorer, chargeback = 1 AS positive,
           CASE scorer WHEN 'never' THEN 0 WHEN 'rule' THEN rule_alert ELSE amount END AS score,
           avg(chargeback) OVER (PARTITION BY scorer ORDER BY score DESC) AS precision_here,
           (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
    FROM ml_features, scorers
    WHERE split = 'test'
    WINDOW upwards AS (PARTITION BY scorer ORDER BY score)
)
SELECT scorer, threshold, count(*) FILTER (score >= threshold) AS alerts,
       count(*) FILTER (score >= threshold AND positive) AS tp, alerts - tp AS fp,
       count(*) FILTER (positive) - tp AS fn, count(score) - alerts - fn AS tn,
       CASE WHEN fp + tn > 0 THEN avg(precision_here) FILTER (positive) END AS pr_auc,
       (avg(mid_rank) FILTER (positive) - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS roc_auc,
       (tp + tn) / greatest(count(score), 1) AS accuracy, tp / greatest(alerts, 1) AS precision,
       tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM scorers
LEFT JOIN scored USING (scorer)
GROUP BY scorer, threshold
