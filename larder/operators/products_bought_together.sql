-- uses: clean_sales
-- Pairs of products in at least one order in a thousand, with how much more often than by chance.
WITH bought AS (SELECT DISTINCT order_id, product_name FROM clean_sales WHERE product_name IS NOT NULL),
single AS (SELECT product_name, count(*) AS n FROM bought GROUP BY product_name),
everything AS (SELECT count(DISTINCT order_id) AS n FROM bought),
pair AS (
  SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders_together
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_name < b.product_name GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, x.n AS orders_a, y.n AS orders_b,
  orders_together * CAST(everything.n AS DOUBLE) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pair JOIN single x ON x.product_name = product_a JOIN single y ON y.product_name = product_b, everything
WHERE orders_together * 1000 >= everything.n
