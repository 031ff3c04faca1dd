-- uses: mean_weekly_forecast, clean_recipes
-- Ranked purchase order from per-SKU mean forecasts.
WITH req AS (
  SELECT r.ingredient, CAST(sum(CAST(w.predicted_qty_week * r.grams AS DECIMAL(38, 6))) AS DOUBLE) AS required_grams
  FROM mean_weekly_forecast w JOIN clean_recipes r ON r.sku = w.sku GROUP BY r.ingredient
), buf AS (
  SELECT ingredient, required_grams, round_even(required_grams * 1.1, 0) AS with_buffer_grams FROM req
)
SELECT row_number() OVER (ORDER BY with_buffer_grams DESC, ingredient)::INTEGER AS rank, ingredient,
  required_grams, with_buffer_grams, round_even(with_buffer_grams / 1000 * 1000, 0) / 1000 AS with_buffer_kg
FROM buf
