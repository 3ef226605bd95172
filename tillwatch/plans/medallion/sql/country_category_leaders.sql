-- uses: gold_daily_sales
SELECT *,
       row_number() OVER (
           PARTITION BY country ORDER BY total_amount DESC, category NULLS LAST
       )::INTEGER AS rank_in_country,
       row_number() OVER (
           ORDER BY total_amount DESC, country NULLS LAST, category NULLS LAST
       )::INTEGER AS overall_rank
FROM (
    SELECT country, category, sum(total_amount)::DECIMAL(18, 2) AS total_amount
    FROM gold_daily_sales
    GROUP BY ALL
)
