-- uses: exported_documents
WITH judged AS (
    SELECT line_id, document,
           CASE WHEN json_type(document, '$.total') = 'DOUBLE'
                     OR regexp_full_match(document ->> '$.total', ' *[+-]?(\d+\.?\d*|\.\d+) *')
                THEN try_cast(try_cast(document ->> '$.total' AS DECIMAL(30, 2)) AS DECIMAL(12, 2))
           END AS total,
           CASE WHEN document IS NULL THEN 'INVALID_JSON'
                WHEN json_type(document) <> 'OBJECT' THEN 'NOT_AN_OBJECT'
                WHEN total IS NULL THEN 'INVALID_TOTAL' END AS quality_reason
    FROM exported_documents
    WHERE doc_kind = 'order'
)
SELECT line_id, quality_reason, document ->> '$.order_id' AS order_id,
       try_cast(document ->> '$.schema_version' AS INTEGER) AS schema_version,
       document ->> '$.status' AS status,
       document ->> '$.shipping.country' AS shipping_country, total,
       coalesce(json_array_length(document, '$.items'), 0)::INTEGER AS item_count,
       coalesce(list_sum(try_cast(document ->> '$.items[*].quantity' AS BIGINT[])), 0)::BIGINT
           AS units,
       CASE WHEN NOT json_exists(document, '$.coupon') THEN 'absent'
            WHEN (document ->> '$.coupon') IS NULL THEN 'null'
            WHEN (document ->> '$.coupon') = '' THEN 'empty'
            ELSE 'set' END AS coupon_state
FROM judged
WHERE quality_reason IS NULL
UNION ALL BY NAME
SELECT line_id, quality_reason FROM judged WHERE quality_reason IS NOT NULL
