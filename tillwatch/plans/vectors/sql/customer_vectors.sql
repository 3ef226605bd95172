-- uses: silver_transactions
SELECT customer_id,
       [sum(amount * (category = 'electronics')::INTEGER) / sum(amount),
        sum(amount * (category = 'home')::INTEGER) / sum(amount),
        sum(amount * (category = 'books')::INTEGER) / sum(amount),
        sum(amount * (category = 'sports')::INTEGER) / sum(amount),
        sum(amount * (category = 'fashion')::INTEGER) / sum(amount),
        count(*) FILTER (payment_channel = 'card') / count(*),
        count(*) FILTER (payment_channel = 'wallet') / count(*),
        count(*) FILTER (payment_channel = 'transfer') / count(*),
        avg(amount) / 2000,
        count(*) FILTER (amount > 1500) / count(*)
       ].list_transform(lambda share: coalesce(share, 0)) AS embedding,
       sum(is_fraud) >= 3 AS flagged
FROM silver_transactions
JOIN silver_products USING (product_id)
GROUP BY customer_id
