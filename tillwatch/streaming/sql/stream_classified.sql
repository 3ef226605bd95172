-- uses: payment_fields, silver_customers, silver_products
SELECT e.* EXCLUDE (source_file, is_object), country, category,
       CASE WHEN NOT is_object THEN 'INVALID_JSON'
            WHEN coalesce(trim(event_id, ' '), '') = '' THEN 'INVALID_EVENT_ID'
            WHEN event_ts IS NULL THEN 'INVALID_EVENT_TS'
            WHEN e.customer_id IS NULL THEN 'INVALID_CUSTOMER_ID'
            WHEN e.product_id IS NULL THEN 'INVALID_PRODUCT_ID'
            WHEN (event_type IN ('purchase', 'control')) IS NOT TRUE THEN 'INVALID_EVENT_TYPE'
            WHEN (event_type = 'purchase' AND amount > 0
                  OR event_type = 'control' AND amount = 0) IS NOT TRUE THEN 'INVALID_AMOUNT'
            WHEN (event_type = 'purchase' AND payment_channel IN ('card', 'wallet', 'transfer')
                  OR event_type = 'control' AND payment_channel = 'control') IS NOT TRUE
                THEN 'INVALID_PAYMENT_CHANNEL'
            WHEN (is_fraud = 0 OR event_type = 'purchase' AND is_fraud = 1) IS NOT TRUE
                THEN 'INVALID_FRAUD_FLAG'
            WHEN string_split(source_file, '/')[-1] IS DISTINCT FROM source_batch_id || '.jsonl'
                THEN 'SOURCE_BATCH_MISMATCH'
            WHEN c.customer_id IS NULL THEN 'UNKNOWN_CUSTOMER'
            WHEN p.product_id IS NULL THEN 'UNKNOWN_PRODUCT'
       END AS quality_reason
FROM payment_fields e
LEFT JOIN silver_customers c ON c.customer_id = e.customer_id
LEFT JOIN silver_products p ON p.product_id = e.product_id
