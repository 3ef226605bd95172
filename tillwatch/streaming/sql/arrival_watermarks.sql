-- uses: first_event_copies
-- `standing` is the watermark that earlier arrivals left.
SELECT *, lag(watermark) OVER (ORDER BY arrival) AS standing
FROM (
    SELECT arrival, max(max(event_ts)) OVER (ORDER BY arrival) AS max_event_ts,
           max_event_ts - INTERVAL 10 MINUTE AS watermark
    FROM (SELECT DISTINCT arrival FROM payment_lines)
    LEFT JOIN first_event_copies USING (arrival)
    GROUP BY arrival
)
