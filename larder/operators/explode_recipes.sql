-- uses: mean_weekly_forecast, clean_recipes
-- Weekly units times each matching recipe line.
SELECT w.sku, r.ingredient, w.predicted_qty_week, r.grams, w.predicted_qty_week * r.grams AS total_grams
FROM mean_weekly_forecast w JOIN clean_recipes r ON r.sku = w.sku
