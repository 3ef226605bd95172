-- uses: stream_window_updates
SELECT window_start, window_end, payment_channel, max(purchases) AS purchases,
       max(total_amount) AS total_amount
FROM stream_window_updates
WHERE closed_in_arrival IS NOT NULL
GROUP BY ALL
