-- uses: clean_sales
-- Orders, lines, units, revenue and average order value per sale date.
SELECT order_date,
  count(DISTINCT order_id)::BIGINT AS orders,
  count(*)::BIGINT AS lines,
  sum(quantity) AS units,
  coalesce(CAST(sum(CAST(total_price AS DECIMAL(38, 6))) AS DOUBLE), 0.0) AS revenue,
  CASE WHEN count(DISTINCT order_id) > 0
       THEN coalesce(CAST(sum(CAST(total_price AS DECIMAL(38, 6))) AS DOUBLE), 0.0) / count(DISTINCT order_id) END AS avg_order_value
FROM clean_sales GROUP BY order_date
