-- uses: payment_fields
SELECT payment_channel, count(*) AS payments, sum(amount)::DECIMAL(18, 2) AS total_amount
FROM payment_fields
WHERE is_object
GROUP BY payment_channel
