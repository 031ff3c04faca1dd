-- Raw lines whose order date is ISO text naming a real day.
SELECT line_id, raw_order_date, order_date FROM (
  SELECT line_id, order_date AS raw_order_date, CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(substr(order_date, 1, 10) AS DATE) END AS order_date FROM order_lines
) d WHERE order_date IS NOT NULL
