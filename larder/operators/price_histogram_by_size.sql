-- uses: clean_sales
-- 30 equal-width unit-price bins per size, empty bins included.
WITH priced AS (
  SELECT size, unit_price AS x FROM clean_sales
  WHERE unit_price IS NOT NULL AND size IN ('S', 'M', 'L', 'XL', 'XXL')
), ranges AS (
  SELECT size,
    CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM priced GROUP BY size
), binned AS (
  SELECT p.size,
    (SELECT count(*) FROM range(1, 30) e(i) WHERE r.lo + e.i * ((r.hi - r.lo) / 30) <= p.x) AS bin
  FROM priced p JOIN ranges r USING (size)
), counts AS (
  SELECT size, bin, count(*) AS n FROM binned GROUP BY size, bin
)
SELECT r.size, b.bin::INTEGER AS bin,
  r.lo + b.bin * ((r.hi - r.lo) / 30) AS bin_start,
  r.lo + (b.bin + 1) * ((r.hi - r.lo) / 30) AS bin_end,
  coalesce(c.n, 0)::BIGINT AS line_count
FROM ranges r CROSS JOIN range(30) b(bin)
LEFT JOIN counts c ON c.size = r.size AND c.bin = b.bin
