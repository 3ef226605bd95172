-- uses: document_devices
SELECT _id, profile.country AS country, devices,
       len([t FOR t IN transactions IF t.is_fraud = 1])::INTEGER AS fraud_transactions
FROM document_devices
WHERE devices >= 2 AND fraud_transactions >= 1
