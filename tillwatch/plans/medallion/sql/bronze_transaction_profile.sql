SELECT count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_ids,
       count(*) FILTER (
           (regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            AND abs(try_cast(amount AS DECIMAL(30, 2))) < 10000000000) IS NOT TRUE
       ) AS invalid_amounts
FROM raw_transactions
