-- uses: daily_sku_demand
-- Modelled series split into training and the final seven-day validation part.
WITH s AS (
  SELECT d.*, max(ds) OVER (PARTITION BY sku) AS m, count(*) OVER (PARTITION BY sku) AS n FROM daily_sku_demand d
), t AS (
  SELECT sku, ds, y, CASE WHEN ds <= CAST(m - 7 AS DATE) THEN 'train' ELSE 'validation' END AS part FROM s WHERE n >= 20
)
SELECT sku, ds, y, part, count(*) FILTER (WHERE part = 'train') OVER (PARTITION BY sku) >= 20 AS has_enough FROM t
