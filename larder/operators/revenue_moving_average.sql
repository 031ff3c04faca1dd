-- uses: daily_revenue
-- Seven-row trailing mean of daily revenue.
SELECT order_date, revenue,
  CASE WHEN count(*) OVER w = 7 THEN avg(revenue) OVER w END AS moving_avg_7
FROM daily_revenue
WINDOW w AS (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
