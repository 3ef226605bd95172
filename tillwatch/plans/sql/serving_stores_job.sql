-- uses: silver_customers, silver_transactions, customer_profile_fields, device_graph
-- uses: graph_two_hop_exposure, graph_components
SELECT customer_id, profile.country, profile.last_device,
       coalesce(history.tx_count, 0) AS tx_count, coalesce(alerts, 0)::BIGINT AS fraud_transactions,
       coalesce(devices, 0) AS devices, coalesce(spent, 0)::DECIMAL(18, 2) AS total_amount,
       coalesce(largest > 1750, false) AS has_large_purchase, node.flagged,
       coalesce(shared_devices, 0) AS shared_devices, component, component_size
FROM silver_customers
LEFT JOIN (
    SELECT customer_id, count(*) AS tx_count, sum(is_fraud) AS alerts, sum(amount) AS spent,
           count(DISTINCT [device_id]) AS devices, max(amount) AS largest
    FROM silver_transactions GROUP BY customer_id
) AS history USING (customer_id)
JOIN customer_profile_fields AS profile ON profile.key = 'customer:' || customer_id
JOIN device_graph AS node ON node.id = 'c:' || customer_id
JOIN graph_components AS network ON network.id = node.id
LEFT JOIN graph_two_hop_exposure AS exposure ON exposure.id = node.id
