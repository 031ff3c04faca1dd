-- uses: daily_sku_demand
-- The week after the last sale date.
SELECT l AS last_date, CAST(l + 1 AS DATE) AS period_start, CAST(l + 7 AS DATE) AS period_end,
  strftime(l + 1, '%Y-%m-%d') || '  to  ' || strftime(l + 7, '%Y-%m-%d') AS period_label
FROM (SELECT max(ds) AS l FROM daily_sku_demand) m
