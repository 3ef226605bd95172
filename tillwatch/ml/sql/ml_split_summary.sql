-- uses: ml_features
SELECT split, count(*) AS row_count,
       min(event_ts)::DATE AS first_date, max(event_ts)::DATE AS last_date,
       ((sum(chargeback)::BIGINT * 20000 + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2)
           AS chargeback_pct,
       ((sum(rule_alert)::BIGINT * 20000 + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2)
           AS rule_alert_pct
FROM ml_features
GROUP BY split
