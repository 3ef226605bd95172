-- uses: gold_daily_sales, gold_batch_summary
WITH kept AS (SELECT * FROM silver_transactions WHERE source_batch_id = 'batch_002'),
held AS (SELECT * FROM silver_quarantine WHERE source_batch_id = 'batch_002'),
published AS (SELECT * FROM gold_batch_summary WHERE source_batch_id = 'batch_002'),
measured (control, test, observed, required) AS (
    SELECT 'silver_no_duplicate_ids', 'equal', count(DISTINCT transaction_id)::DECIMAL(18, 2),
           count(*)::DECIMAL(18, 2)
    FROM silver_transactions
    UNION ALL
    SELECT 'gold_reconciles_rows', 'equal', sum(transaction_count)::BIGINT,
           (SELECT count(*) FROM silver_transactions)
    FROM gold_daily_sales
    UNION ALL
    SELECT 'gold_reconciles_amount', 'equal', sum(total_amount),
           (SELECT sum(amount) FROM silver_transactions)
    FROM gold_daily_sales
    UNION ALL
    SELECT 'batch_is_visible_in_gold', 'termwise',
           sum(accepted_transactions + rejected_transactions)::BIGINT,
           (SELECT count(*) FROM kept) + (SELECT count(*) FROM held)
    FROM published
    UNION ALL
    SELECT 'batch_arrived_in_bronze', 'minimum', count(*), 1
    FROM transaction_batches WHERE source_batch_id = 'batch_002'
    UNION ALL
    SELECT 'batch_arrived_in_silver', 'minimum', count(*), 1 FROM kept
    UNION ALL
    SELECT 'batch_has_controlled_rejections', 'minimum', count(*), 2 FROM held
    UNION ALL
    SELECT 'historical_correction_applied', 'minimum', count(*), 1 FROM kept
    WHERE transaction_id IN (
        SELECT transaction_id_typed FROM transaction_quality WHERE source_batch_id = 'initial')
)
SELECT control, coalesce(observed, 0)::DECIMAL(18, 2) AS observed,
       coalesce(required, 0)::DECIMAL(18, 2) AS required,
       CASE test
           WHEN 'equal' THEN coalesce(observed, 0) = coalesce(required, 0)
           WHEN 'minimum' THEN observed >= required
           ELSE EXISTS (FROM published
                        WHERE accepted_transactions = (SELECT count(*) FROM kept)
                          AND rejected_transactions = (SELECT count(*) FROM held))
       END AS passed
FROM measured
