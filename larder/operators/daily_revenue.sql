-- uses: clean_sales
-- Revenue per sale date.
SELECT order_date, coalesce(CAST(sum(CAST(total_price AS DECIMAL(38, 6))) AS DOUBLE), 0.0) AS revenue FROM clean_sales GROUP BY order_date
