-- uses: clean_sales
-- The 20 products with the most units.
SELECT row_number() OVER (ORDER BY units DESC, product_name)::INTEGER AS rank, product_name, units
FROM (SELECT product_name, sum(quantity) AS units FROM clean_sales WHERE product_name IS NOT NULL GROUP BY 1) p
ORDER BY units DESC, product_name LIMIT 20
