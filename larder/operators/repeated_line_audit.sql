-- Line ids received more than once.
SELECT line_id, count(*)::BIGINT AS copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM order_lines GROUP BY line_id HAVING count(*) > 1
