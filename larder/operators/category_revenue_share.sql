-- uses: clean_sales
-- Each category's share of revenue in percent, one place.
SELECT category, revenue,
  CASE WHEN sum(revenue) OVER () <> 0 THEN round_even(1000.0 * revenue / sum(revenue) OVER (), 0) / 10.0 END AS share_pct
FROM (SELECT category, coalesce(CAST(sum(CAST(total_price AS DECIMAL(38, 6))) AS DOUBLE), 0.0) AS revenue FROM clean_sales GROUP BY category) c
ORDER BY revenue DESC, category
