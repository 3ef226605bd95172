-- uses: arrival_watermarks
WITH counted AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end, payment_channel, arrival, amount
    FROM first_event_copies
    JOIN arrival_watermarks USING (arrival)
    WHERE event_type = 'purchase' AND (window_end <= standing) IS NOT TRUE
)
SELECT window_start, window_end, payment_channel, arrival AS emitted_in_arrival,
       (sum(count(*)) OVER so_far)::BIGINT AS purchases,
       (sum(sum(amount)) OVER so_far)::DECIMAL(18, 2) AS total_amount,
       (SELECT min(w.arrival) FROM arrival_watermarks w WHERE watermark >= window_end)
           AS closed_in_arrival
FROM counted
GROUP BY window_start, window_end, payment_channel, arrival
WINDOW so_far AS (PARTITION BY window_start, payment_channel ORDER BY arrival)
