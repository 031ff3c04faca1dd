-- uses: clean_sales
-- Revenue per category, largest first.
SELECT category, coalesce(CAST(sum(CAST(total_price AS DECIMAL(38, 6))) AS DOUBLE), 0.0) AS revenue FROM clean_sales GROUP BY category ORDER BY revenue DESC, category
