-- uses: clean_sales
-- Units per month of the year and category.
SELECT month(order_date)::INTEGER AS month, category, coalesce(sum(quantity), 0.0) AS units
FROM clean_sales GROUP BY 1, 2
