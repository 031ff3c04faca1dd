-- uses: clean_sales
-- Orders, lines, units and revenue per month, weekday, category and size, with all subtotals as nulls.
SELECT month, CAST(weekday AS INTEGER) AS weekday, category, size, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(quantity) AS units,
  coalesce(CAST(sum(CAST(total_price AS DECIMAL(38, 6))) AS DOUBLE), 0.0) AS revenue
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month, isodow(order_date) - 1 AS weekday FROM clean_sales)
GROUP BY CUBE (month, weekday, category, size) HAVING count(*) > 0
