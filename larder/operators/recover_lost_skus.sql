-- uses: annotated_sales
-- Clean lines whose SKU is missing or padded, with the SKU found for them.
WITH lines AS (
  SELECT *, regexp_replace(raw_sku, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS bare
  FROM annotated_sales WHERE kept
), counted AS (
  SELECT product_name, size, raw_sku, count(*) AS n FROM lines WHERE raw_sku = bare AND bare <> '' GROUP BY ALL
), usual AS (
  SELECT product_name, size, raw_sku AS usual_sku FROM counted
  QUALIFY row_number() OVER (PARTITION BY product_name, size ORDER BY n DESC, raw_sku) = 1
)
SELECT line_id, order_date, quantity, sku AS current_sku, coalesce(nullif(bare, ''), usual_sku) AS found_sku
FROM lines LEFT JOIN usual USING (product_name, size)
WHERE raw_sku IS NULL OR raw_sku <> bare OR bare = ''
