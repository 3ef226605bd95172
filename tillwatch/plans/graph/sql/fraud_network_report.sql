-- uses: graph_components, gold_customer_risk, charged_back_ids
WITH members AS (
    SELECT component, count(*) FILTER (label = 'Customer') AS customers,
           count(*) FILTER (label = 'Device') AS devices,
           count(*) FILTER (flagged) AS flagged_customers,
           count(*) FILTER (risk_level = 'high') AS high_risk_customers
    FROM graph_components
    JOIN device_graph USING (id)
    LEFT JOIN gold_customer_risk ON id = 'c:' || customer_id
    GROUP BY component
), turnover AS (
    SELECT component, count(*) AS transaction_count, sum(amount)::DECIMAL(18, 2) AS total_amount,
           count(lost.transaction_id) AS chargebacks,
           coalesce(sum(amount) FILTER (lost.transaction_id IS NOT NULL), 0)::DECIMAL(18, 2)
               AS chargeback_amount
    FROM silver_transactions t
    JOIN graph_components ON id = 'c:' || customer_id
    LEFT JOIN charged_back_ids lost ON lost.transaction_id = t.transaction_id
    GROUP BY component
)
SELECT * FROM members JOIN turnover USING (component)
WHERE customers >= 2 AND flagged_customers >= 1
