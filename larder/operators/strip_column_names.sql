-- Recipe lines unchanged under stripped column names.
SELECT sku, ingredient, grams FROM recipe_lines
