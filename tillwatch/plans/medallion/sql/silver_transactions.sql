-- uses: current_transaction_versions
SELECT transaction_id_typed AS transaction_id, customer_id_typed AS customer_id,
       product_id_typed AS product_id, event_ts_typed AS event_ts, amount_typed AS amount,
       payment_channel, device_id, is_fraud_typed AS is_fraud, source_batch_id,
       updated_at_typed AS updated_at
FROM current_transaction_versions
WHERE quality_reason IS NULL
