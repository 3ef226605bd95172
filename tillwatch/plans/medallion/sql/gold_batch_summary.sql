-- uses: silver_transactions, silver_quarantine
SELECT source_batch_id, count(amount) AS accepted_transactions,
       count(*) - count(amount) AS rejected_transactions,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_amount,
       coalesce(sum(is_fraud), 0)::BIGINT AS fraud_transactions,
       rejected_transactions / count(*) AS rejection_rate
FROM (
    SELECT source_batch_id, amount, is_fraud FROM silver_transactions
    UNION ALL
    SELECT source_batch_id, NULL, NULL FROM silver_quarantine
)
GROUP BY source_batch_id
