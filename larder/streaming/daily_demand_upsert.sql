-- uses: daily_sku_demand
-- The stored daily demand after every arrival day is merged.
SELECT * FROM daily_sku_demand
