-- uses: daily_sku_demand
-- Per SKU history length and the method it gets.
SELECT sku, count(*)::BIGINT AS days_sold, avg(y) AS mean_y, max(ds) AS last_date,
  CASE WHEN count(*) >= 20 THEN 'seasonal' ELSE 'mean_fallback' END AS method
FROM daily_sku_demand GROUP BY sku
