-- uses: daily_sku_demand
-- Per SKU history span, days since its last sale and the days of the coming week it is forecast for.
WITH per_sku AS (
  SELECT sku, min(ds) AS first_sale, max(ds) AS last_sale, count(*)::BIGINT AS days_sold
  FROM daily_sku_demand GROUP BY sku
),
overall AS (SELECT max(last_sale) AS last_date FROM per_sku)
SELECT sku, first_sale, last_sale, days_sold,
  (last_sale - first_sale + 1)::INT AS span_days,
  (last_date - last_sale)::INT AS days_since_last_sale,
  CASE WHEN days_sold >= 20 THEN 'seasonal' ELSE 'mean_fallback' END AS method,
  (CASE WHEN days_sold >= 20 THEN greatest(7 - (last_date - last_sale), 0) ELSE 7 END)::INT AS forecast_days
FROM per_sku CROSS JOIN overall
