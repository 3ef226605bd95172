SELECT id AS customer_id, country, segment,
       CASE WHEN regexp_full_match(created_date, ' *\d{4}-\d\d-\d\d *')
            THEN try_cast(trim(created_date, ' ') AS DATE) END AS created_date,
       lower(trim(email, ' ')) AS email
FROM (
    SELECT *, try_cast(customer_id AS BIGINT) AS id
    FROM raw_customers
    WHERE regexp_full_match(customer_id, ' *[+-]?\d+ *')
) AS raw
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY ingested_at DESC, raw.country DESC NULLS LAST, raw.segment DESC NULLS LAST,
             raw.created_date DESC NULLS LAST, raw.email DESC NULLS LAST
) = 1
