SELECT *, 'initial' AS source_batch_id, event_ts AS updated_at FROM raw_transactions
UNION ALL
SELECT nullif(COLUMNS(*), '') FROM transaction_batches
