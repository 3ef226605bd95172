-- uses: customer_documents
-- Devices are wrapped in a struct so that an unknown one counts as a value.
SELECT *, len(list_distinct([{'id': t.device_id} FOR t IN transactions]))::INTEGER AS devices
FROM customer_documents
