WITH objects AS (
    SELECT *, CASE WHEN json_valid(raw_json) AND regexp_matches(raw_json, '^\s*\{')
                   THEN raw_json::JSON END AS document
    FROM payment_lines
), texts AS (
    SELECT *, document ->> 'customer_id' AS customer, document ->> 'product_id' AS product,
           document ->> 'amount' AS money, document ->> 'is_fraud' AS flag,
           regexp_extract(
               document ->> 'event_ts',
               '^ *(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?)?'
                   || '(Z|[+-]\d\d(?::?\d\d)?)? *$',
               ['day', 'clock', 'seconds', 'zone']) AS part
    FROM objects
)
SELECT line_id, arrival, source_file, document IS NOT NULL AS is_object,
       document ->> 'event_id' AS event_id,
       try_cast(nullif(part.day, '') || ' ' || coalesce(nullif(part.clock, ''), '00:00')
                || coalesce(nullif(part.seconds, ''), ':00') || coalesce(nullif(part.zone, ''), 'Z')
                AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_ts,
       CASE WHEN regexp_full_match(customer, ' *[+-]?\d+ *')
            THEN try_cast(customer AS BIGINT) END AS customer_id,
       CASE WHEN regexp_full_match(product, ' *[+-]?\d+ *')
            THEN try_cast(product AS BIGINT) END AS product_id,
       CASE WHEN regexp_full_match(money, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN try_cast(try_cast(money AS DECIMAL(30, 2)) AS DECIMAL(12, 2)) END AS amount,
       document ->> 'payment_channel' AS payment_channel,
       CASE WHEN regexp_full_match(flag, ' *[+-]?\d+ *')
            THEN try_cast(flag AS INTEGER) END AS is_fraud,
       document ->> 'event_type' AS event_type, document ->> 'source_batch_id' AS source_batch_id
FROM texts
