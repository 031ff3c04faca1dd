-- uses: mean_weekly_forecast, clean_recipes
-- Forecast SKUs without a recipe.
SELECT sku FROM mean_weekly_forecast w WHERE NOT EXISTS (SELECT 1 FROM clean_recipes r WHERE r.sku = w.sku)
