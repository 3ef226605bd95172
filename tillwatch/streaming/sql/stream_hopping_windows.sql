-- uses: arrival_watermarks
SELECT window_start, window_end, count(*) AS purchases, sum(amount)::DECIMAL(18, 2) AS total_amount
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - hop * INTERVAL 5 MINUTE AS window_start,
           window_start + INTERVAL 10 MINUTE AS window_end
    FROM (SELECT *, unnest([0, 1]) AS hop FROM first_event_copies)
    JOIN arrival_watermarks USING (arrival)
)
WHERE event_type = 'purchase' AND (window_end <= standing) IS NOT TRUE
  AND window_end <= (SELECT max(watermark) FROM arrival_watermarks)
GROUP BY ALL
