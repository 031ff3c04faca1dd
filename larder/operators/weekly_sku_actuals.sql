-- uses: daily_sku_demand
-- Units per SKU and week ending Sunday, empty weeks inside the span as 0.
WITH weekly AS (
  SELECT sku, CAST(ds + CAST(7 - isodow(ds) AS INTEGER) AS DATE) AS week_end, sum(y) AS units FROM daily_sku_demand GROUP BY 1, 2
), spans AS (SELECT sku, min(week_end) AS f, max(week_end) AS l FROM weekly GROUP BY sku),
weeks AS (SELECT sku, CAST(unnest(generate_series(f, l, INTERVAL 7 DAY)) AS DATE) AS week_end FROM spans)
SELECT w.sku, w.week_end, coalesce(k.units, 0.0) AS units
FROM weeks w LEFT JOIN weekly k ON k.sku = w.sku AND k.week_end = w.week_end
