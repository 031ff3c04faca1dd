-- uses: daily_sku_demand, clean_recipes
-- Grams of each ingredient consumed per day by past sales.
SELECT d.ds, r.ingredient, sum(d.y * r.grams) AS grams_used
FROM daily_sku_demand d JOIN clean_recipes r ON r.sku = d.sku GROUP BY 1, 2
