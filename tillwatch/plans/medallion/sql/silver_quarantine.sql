-- uses: current_transaction_versions
SELECT transaction_id, customer_id, product_id, event_ts, amount, payment_channel, device_id,
       is_fraud, source_batch_id, updated_at, quality_reason
FROM current_transaction_versions
WHERE quality_reason IS NOT NULL
