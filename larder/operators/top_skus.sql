-- uses: daily_sku_demand
-- The six SKUs with the most units.
SELECT row_number() OVER (ORDER BY units DESC, sku)::INTEGER AS rank, sku, units
FROM (SELECT sku, sum(y) AS units FROM daily_sku_demand GROUP BY sku) s
ORDER BY units DESC, sku LIMIT 6
