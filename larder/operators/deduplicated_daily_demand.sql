-- uses: clean_sales
-- Units per SKU and day with each line id counted once, and with its repeats.
SELECT sku, ds, sum(quantity) AS y, sum(quantity * copies) AS y_with_repeats, sum(copies - 1)::BIGINT AS extra_copies
FROM (
  SELECT line_id, min(sku) AS sku, min(order_date) AS ds, min(quantity) AS quantity, count(*) AS copies
  FROM clean_sales WHERE sku IS NOT NULL GROUP BY line_id
) AS lines
GROUP BY sku, ds
