-- uses: daily_sku_demand
-- Weekly units per SKU from its mean daily demand.
SELECT sku, CAST(greatest(round_even(round_even(avg(y) * 7.0 * 1e6, 0) / 1e6, 0), 0) AS BIGINT) AS predicted_qty_week FROM daily_sku_demand GROUP BY sku
