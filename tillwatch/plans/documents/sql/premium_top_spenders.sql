-- uses: document_devices
SELECT _id,
       row_number() OVER (ORDER BY stats.total_amount DESC NULLS LAST, _id)::INTEGER AS spend_rank,
       profile.country AS country, stats.tx_count AS tx_count, stats.total_amount AS total_amount,
       len([t FOR t IN transactions IF t.amount > 1750]) > 0 AS has_large_purchase, devices,
       transactions[1].event_ts AS last_purchase
FROM document_devices
WHERE profile.segment = 'premium'
QUALIFY spend_rank <= 10
