-- uses: received_transactions, transaction_times, silver_customers, silver_products
SELECT *,
       CASE WHEN transaction_id_typed IS NULL THEN 'INVALID_TRANSACTION_ID'
            WHEN customer_id_typed IS NULL THEN 'INVALID_CUSTOMER_ID'
            WHEN product_id_typed IS NULL THEN 'INVALID_PRODUCT_ID'
            WHEN event_ts_typed IS NULL THEN 'INVALID_EVENT_TS'
            WHEN (amount_typed > 0) IS NOT TRUE THEN 'INVALID_AMOUNT'
            WHEN (payment_channel IN ('card', 'wallet', 'transfer')) IS NOT TRUE
                THEN 'INVALID_PAYMENT_CHANNEL'
            WHEN (is_fraud_typed IN (0, 1)) IS NOT TRUE THEN 'INVALID_FRAUD_FLAG'
            WHEN updated_at_typed IS NULL THEN 'INVALID_UPDATED_AT'
            WHEN customer_id_typed NOT IN (SELECT c.customer_id FROM silver_customers c)
                THEN 'UNKNOWN_CUSTOMER'
            WHEN product_id_typed NOT IN (SELECT p.product_id FROM silver_products p)
                THEN 'UNKNOWN_PRODUCT'
       END AS quality_reason
FROM (
    SELECT v.*,
           CASE WHEN regexp_full_match(transaction_id, ' *[+-]?\d+ *')
                THEN try_cast(transaction_id AS BIGINT) END AS transaction_id_typed,
           CASE WHEN regexp_full_match(customer_id, ' *[+-]?\d+ *')
                THEN try_cast(customer_id AS BIGINT) END AS customer_id_typed,
           CASE WHEN regexp_full_match(product_id, ' *[+-]?\d+ *')
                THEN try_cast(product_id AS BIGINT) END AS product_id_typed,
           happened.utc AS event_ts_typed,
           CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+) *')
                THEN try_cast(try_cast(amount AS DECIMAL(30, 2)) AS DECIMAL(12, 2))
           END AS amount_typed,
           CASE WHEN regexp_full_match(is_fraud, ' *[+-]?\d+ *')
                THEN try_cast(is_fraud AS INTEGER) END AS is_fraud_typed,
           written.utc AS updated_at_typed
    FROM (SELECT DISTINCT * FROM received_transactions) v
    LEFT JOIN transaction_times happened ON happened.text = v.event_ts
    LEFT JOIN transaction_times written ON written.text = v.updated_at
)
