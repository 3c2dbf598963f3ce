-- Each country's monthly sales beside the month before, and how much of the change came from volume, price, new and lost products.
WITH sold AS (
  SELECT country, date_trunc('month', invoice_date) AS m, upper(stock_code) AS code,
         SUM(quantity)::HUGEINT AS q, SUM((quantity * unit_price * 1000)::HUGEINT)::HUGEINT AS r
  FROM invoice_lines
  WHERE invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price IS NOT NULL AND invoice_date IS NOT NULL
  GROUP BY ALL
), months AS (SELECT DISTINCT country, m FROM sold
), paired AS (
  SELECT country, m, code, q, r, NULL AS q0, NULL AS r0 FROM sold
  UNION ALL
  SELECT country, m + INTERVAL 1 MONTH, code, NULL, NULL, q, r FROM sold
), codes AS (
  SELECT country, m, code, MAX(q) AS q, MAX(r) AS r, MAX(q0) AS q0, MAX(r0) AS r0 FROM paired GROUP BY ALL
), effects AS (
  SELECT *, CASE WHEN q IS NOT NULL AND q0 IS NOT NULL
                 THEN sign((q - q0) * r0)::HUGEINT * ((2 * abs((q - q0) * r0) + q0) // (2 * q0)) END AS volume
  FROM codes
)
SELECT e.country, e.m AS invoice_month,
       COALESCE(SUM(r), 0)::DECIMAL(35,0) * 0.001 AS revenue,
       COALESCE(SUM(r0), 0)::DECIMAL(35,0) * 0.001 AS previous_revenue,
       COALESCE(SUM(volume), 0)::DECIMAL(35,0) * 0.001 AS volume_effect,
       COALESCE(SUM(r - r0 - volume), 0)::DECIMAL(35,0) * 0.001 AS price_effect,
       COALESCE(SUM(r) FILTER (WHERE q0 IS NULL), 0)::DECIMAL(35,0) * 0.001 AS new_effect,
       COALESCE(-SUM(r0) FILTER (WHERE q IS NULL), 0)::DECIMAL(35,0) * 0.001 AS lost_effect
FROM effects e JOIN months ON e.country IS NOT DISTINCT FROM months.country AND e.m = months.m
GROUP BY e.country, e.m
