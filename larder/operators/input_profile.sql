-- Row and column count of each raw input.
SELECT 'order_lines' AS table_name, (SELECT count(*) FROM order_lines)::BIGINT AS row_count,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'order_lines')::INTEGER AS column_count
UNION ALL
SELECT 'recipe_lines', (SELECT count(*) FROM recipe_lines)::BIGINT,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'recipe_lines')::INTEGER
