-- uses: daily_sku_demand
-- Flat mean forecast for short histories over the week after the last sale date.
WITH routes AS (SELECT sku, avg(y) AS mu FROM daily_sku_demand GROUP BY sku HAVING count(*) < 20),
last AS (SELECT max(ds) AS l FROM daily_sku_demand)
SELECT sku, CAST(l + CAST(d.i AS INTEGER) AS DATE) AS ds, greatest(mu, 0.0) AS yhat, greatest(mu * 0.7, 0.0) AS yhat_lower,
  mu * 1.3 AS yhat_upper, 'mean_fallback' AS method
FROM routes CROSS JOIN last CROSS JOIN range(1, 8) d(i)
