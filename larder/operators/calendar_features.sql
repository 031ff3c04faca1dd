-- uses: daily_sku_demand
-- Daily demand with weekday, month and ISO week.
SELECT sku, ds, y, (isodow(ds) - 1)::INTEGER AS weekday, month(ds)::INTEGER AS month, week(ds)::INTEGER AS week
FROM daily_sku_demand
