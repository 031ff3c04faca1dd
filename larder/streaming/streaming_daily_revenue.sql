-- uses: clean_sales
-- Daily revenue from lines that reached the feed before 00:00 UTC of sale day + 3.
SELECT order_date, coalesce(CAST(sum(CAST(total_price AS DECIMAL(38, 6))) AS DOUBLE), 0.0) AS revenue FROM clean_sales
WHERE epoch_us(loaded_at) < (CAST(order_date - DATE '1970-01-01' AS BIGINT) + 3) * 86400000000
GROUP BY order_date
