-- NaN is found with isnan: Parquet statistics omit it, and DuckDB decides comparisons by them.
SELECT * EXCLUDE (started_at),
       row_number() OVER (
           experiment ORDER BY test_pr_auc DESC NULLS LAST, started_at DESC, run_id
       )::INTEGER AS pr_auc_rank,
       row_number() OVER (
           experiment ORDER BY test_accuracy DESC NULLS LAST, started_at DESC, run_id
       )::INTEGER AS accuracy_rank,
       (test_pr_auc > 0.5 AND model_type <> 'logistic_regression') IS TRUE AS shortlisted
FROM (
    SELECT run_id, experiment_id, started_at, params.model_type AS model_type,
           params.feature_set AS feature_set,
           if(isnan(metrics.test_pr_auc), NULL, metrics.test_pr_auc) AS test_pr_auc,
           if(isnan(metrics.test_accuracy), NULL, metrics.test_accuracy) AS test_accuracy,
           if(isnan(metrics.train_pr_auc), NULL, metrics.train_pr_auc) - test_pr_auc AS overfit_gap
    FROM model_runs
    WHERE run_kind = 'modelo'
)
WINDOW experiment AS (PARTITION BY experiment_id)
