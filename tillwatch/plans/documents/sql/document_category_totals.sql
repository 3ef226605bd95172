-- uses: customer_documents
SELECT t.product.category AS category, count(*) AS transactions,
       sum(t.amount::DECIMAL(12, 2))::DOUBLE AS total_amount
FROM (SELECT unnest(transactions) AS t FROM customer_documents)
GROUP BY ALL
