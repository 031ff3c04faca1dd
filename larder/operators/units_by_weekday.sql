-- uses: clean_sales
-- Units per weekday, seven rows from Monday.
SELECT d.weekday::INTEGER AS weekday,
  ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][d.weekday + 1] AS day_name,
  u.units, d.weekday >= 4 AS is_weekend
FROM range(7) d(weekday)
LEFT JOIN (SELECT isodow(order_date) - 1 AS weekday, sum(quantity) AS units FROM clean_sales GROUP BY 1) u
  ON u.weekday = d.weekday
