-- Sizes upper-cased, missing sizes 'M'.
SELECT line_id, coalesce(upper(size), 'M') AS size FROM order_lines
