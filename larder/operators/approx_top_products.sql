-- uses: clean_sales
-- Products holding at least one percent of all units (exact totals).
SELECT product_name, units AS units_estimate FROM (
  SELECT product_name, sum(quantity) AS units, sum(sum(quantity)) OVER () AS total
  FROM clean_sales WHERE product_name IS NOT NULL GROUP BY product_name
) p WHERE units >= 0.01 * total
