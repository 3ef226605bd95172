-- uses: gold_daily_sales
SELECT category, sum(total_amount)::DECIMAL(18, 2) AS total_amount,
       row_number() OVER (ORDER BY sum(total_amount) DESC, category NULLS LAST)::INTEGER
           AS sales_rank
FROM gold_daily_sales
GROUP BY category
