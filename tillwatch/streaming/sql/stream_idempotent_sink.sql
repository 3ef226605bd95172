-- uses: stream_classified
SELECT event_id, event_ts, customer_id, amount, payment_channel, source_batch_id
FROM stream_classified
WHERE quality_reason IS NULL AND event_type = 'purchase'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival, line_id) = 1
