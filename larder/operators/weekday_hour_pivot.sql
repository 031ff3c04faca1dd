-- uses: clean_sales
-- Units by weekday and observed hour, long form.
WITH timed AS (
  SELECT isodow(order_date) - 1 AS weekday, CAST(split_part(order_time, ':', 1) AS INTEGER) AS hour, quantity
  FROM clean_sales
  WHERE regexp_matches(order_time, '^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]$')
), cells AS (SELECT weekday, hour, sum(quantity) AS units FROM timed GROUP BY 1, 2)
SELECT d.weekday::INTEGER AS weekday, h.hour::INTEGER AS hour,
  CASE WHEN d.weekday IN (SELECT weekday FROM cells) THEN coalesce(c.units, 0.0) END AS units
FROM range(7) d(weekday) CROSS JOIN (SELECT DISTINCT hour FROM cells) h
LEFT JOIN cells c ON c.weekday = d.weekday AND c.hour = h.hour
