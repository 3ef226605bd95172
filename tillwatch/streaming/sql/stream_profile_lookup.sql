-- uses: stream_classified, customer_profile_fields
SELECT line_id, event_id, amount, key, p.country, tx_count, fraud_transactions, last_device
FROM stream_classified
JOIN customer_profile_fields p ON key = 'customer:' || customer_id
WHERE quality_reason IS NULL AND event_type = 'purchase'
