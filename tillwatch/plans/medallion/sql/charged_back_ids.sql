SELECT DISTINCT try_cast(notice.transaction_id AS BIGINT) AS transaction_id
FROM chargebacks notice
WHERE regexp_full_match(notice.transaction_id, ' *[+-]?\d+ *')
  AND try_cast(notice.transaction_id AS BIGINT) IS NOT NULL
