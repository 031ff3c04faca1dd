-- uses: mean_forecast_replenishment
-- The 20 largest purchase-order lines in kilograms.
SELECT rank, ingredient, with_buffer_kg FROM mean_forecast_replenishment WHERE rank <= 20
