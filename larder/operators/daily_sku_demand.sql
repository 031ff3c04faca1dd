-- uses: clean_sales
-- Units per SKU and sale date.
SELECT sku, order_date AS ds, sum(quantity) AS y FROM clean_sales WHERE sku IS NOT NULL GROUP BY sku, order_date
