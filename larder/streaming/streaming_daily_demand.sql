-- uses: clean_sales
-- Daily demand from lines that reached the feed before 00:00 UTC of sale day + 3.
SELECT sku, order_date AS ds, sum(quantity) AS y FROM clean_sales
WHERE sku IS NOT NULL AND epoch_us(loaded_at) < (CAST(order_date - DATE '1970-01-01' AS BIGINT) + 3) * 86400000000
GROUP BY sku, order_date
