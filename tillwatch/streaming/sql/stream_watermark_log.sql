-- uses: stream_window_updates
SELECT w.arrival, count(event_id) AS events, max_event_ts, watermark,
       count(*) FILTER (event_ts < standing) AS late_events,
       count(*) FILTER (time_bucket(INTERVAL 5 MINUTE, event_ts) + INTERVAL 5 MINUTE <= standing)
           AS dropped_events,
       (SELECT count(DISTINCT (u.window_start, u.payment_channel)) FROM stream_window_updates u
        WHERE closed_in_arrival <= w.arrival) AS windows_emitted
FROM arrival_watermarks w
LEFT JOIN first_event_copies e ON e.arrival = w.arrival
GROUP BY w.arrival, max_event_ts, watermark
