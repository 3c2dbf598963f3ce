-- Business-wide monthly revenue rounded to units, with a running total of the unrounded months.
WITH monthly AS (
  SELECT date_trunc('month', invoice_date) AS invoice_month, SUM(quantity * unit_price) AS v
  FROM invoice_lines GROUP BY date_trunc('month', invoice_date)
)
SELECT invoice_month, ROUND(v, 0)::DECIMAL(31,0) AS monthly_revenue,
       SUM(v) OVER (ORDER BY invoice_month ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38,3) AS cumulative_revenue
FROM monthly
