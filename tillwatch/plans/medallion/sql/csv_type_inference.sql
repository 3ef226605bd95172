-- uses: transaction_times
SELECT column_name, count(text) AS non_null,
       count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, ' *[+-]?\d+ *')) AS integers,
       count(*) FILTER (
           regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
       ) AS numbers,
       count(utc) AS times,
       CASE non_null WHEN 0 THEN 'string' WHEN integers THEN 'bigint' WHEN numbers THEN 'double'
                     WHEN times THEN 'timestamp' ELSE 'string' END AS inferred_type
FROM (SELECT column_name FROM (DESCRIBE raw_transactions))
LEFT JOIN (FROM raw_transactions UNPIVOT (text FOR column_name IN (COLUMNS(*)))) USING (column_name)
LEFT JOIN transaction_times USING (text)
GROUP BY column_name
