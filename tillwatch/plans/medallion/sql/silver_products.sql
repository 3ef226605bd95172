SELECT id AS product_id, category, price
FROM (
    SELECT *, try_cast(product_id AS BIGINT) AS id
    FROM raw_products
    WHERE regexp_full_match(product_id, ' *[+-]?\d+ *')
)
WHERE id IS NOT NULL
QUALIFY price > 0 AND row_number() OVER (
    PARTITION BY id ORDER BY ingested_at DESC, category DESC NULLS LAST, price DESC NULLS LAST
) = 1
