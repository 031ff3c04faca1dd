-- uses: clean_sales
-- Clean lines that reached the feed on or after 00:00 UTC of sale day + 3.
SELECT line_id, sku, order_date, loaded_at,
  (CAST(floor(epoch_us(loaded_at) / 86400000000) AS INTEGER) - (order_date - DATE '1970-01-01'))::INTEGER AS days_late
FROM clean_sales
WHERE epoch_us(loaded_at) >= (CAST(order_date - DATE '1970-01-01' AS BIGINT) + 3) * 86400000000
