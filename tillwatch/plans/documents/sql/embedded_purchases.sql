-- uses: silver_transactions
SELECT customer_id AS _id, amount, is_fraud,
       row_number() OVER (PARTITION BY customer_id ORDER BY event_ts DESC, transaction_id DESC)
           AS recency,
       {'event_ts': strftime(event_ts, '%Y-%m-%d %H:%M:%S'), 'transaction_id': transaction_id,
        'amount': amount::DOUBLE, 'payment_channel': payment_channel, 'device_id': device_id,
        'is_fraud': is_fraud,
        'product': {'product_id': product_id, 'category': category, 'price': price::DOUBLE}}
           AS purchase
FROM silver_transactions
JOIN silver_products USING (product_id)
