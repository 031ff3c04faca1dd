-- Missing SKUs derived from the product name.
SELECT line_id,
       coalesce(sku, regexp_replace(lower(product_name), '[^a-z0-9]', '_', 'g')) AS sku,
       sku IS NULL AND product_name IS NOT NULL AS imputed
FROM order_lines
