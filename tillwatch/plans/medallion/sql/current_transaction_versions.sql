-- uses: transaction_quality
SELECT * FROM transaction_quality
QUALIFY transaction_id_typed IS NULL OR row_number() OVER (
    PARTITION BY transaction_id_typed
    ORDER BY updated_at_typed DESC NULLS LAST, source_batch_id DESC, transaction_id DESC,
             customer_id DESC NULLS LAST, product_id DESC NULLS LAST, event_ts DESC NULLS LAST,
             amount DESC NULLS LAST, payment_channel DESC NULLS LAST, device_id DESC NULLS LAST,
             is_fraud DESC NULLS LAST, updated_at DESC NULLS LAST
) = 1
