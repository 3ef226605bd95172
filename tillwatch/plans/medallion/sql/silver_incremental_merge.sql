-- uses: transaction_quality
-- The stored row is the candidate written last, from the first run that offered that time.
WITH runs AS (
    SELECT batch, row_number() OVER (ORDER BY batch)::INTEGER AS run
    FROM (SELECT DISTINCT source_batch_id AS batch FROM transaction_batches)
), candidates AS (
    SELECT * FROM transaction_quality
    JOIN runs ON source_batch_id = 'initial' OR source_batch_id <= batch
    QUALIFY quality_reason IS NULL AND row_number() OVER (
        PARTITION BY run, transaction_id_typed
        ORDER BY updated_at_typed DESC NULLS LAST, source_batch_id DESC, transaction_id DESC,
                 customer_id DESC NULLS LAST, product_id DESC NULLS LAST, event_ts DESC NULLS LAST,
                 amount DESC NULLS LAST, payment_channel DESC NULLS LAST,
                 device_id DESC NULLS LAST, is_fraud DESC NULLS LAST, updated_at DESC NULLS LAST
    ) = 1
)
SELECT transaction_id_typed AS transaction_id, customer_id_typed AS customer_id,
       product_id_typed AS product_id, event_ts_typed AS event_ts, amount_typed AS amount,
       payment_channel, device_id, is_fraud_typed AS is_fraud, source_batch_id,
       updated_at_typed AS updated_at, run AS written_in_run
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY transaction_id_typed ORDER BY updated_at_typed DESC, run
) = 1
