-- uses: customer_profile_fields
SELECT * FROM customer_profile_fields WHERE country = 'AR'
