-- Per month, each stock code's net revenue, its dense rank and its exact share of the month (4 places).
WITH monthly AS (
  SELECT date_trunc('month', invoice_date) AS invoice_month, stock_code, SUM(quantity * unit_price)::DECIMAL(33,3) AS month_revenue
  FROM invoice_lines GROUP BY 1, 2
), ranked AS (
  SELECT *, DENSE_RANK() OVER (PARTITION BY invoice_month ORDER BY month_revenue DESC NULLS FIRST)::INTEGER AS month_rank,
         (month_revenue * 1000)::HUGEINT AS p,
         NULLIF((SUM(month_revenue) OVER (PARTITION BY invoice_month) * 1000)::HUGEINT, 0) AS q
  FROM monthly
)
SELECT invoice_month, stock_code, month_revenue, month_rank,
       ((sign(p) * sign(q) * ((abs(p) * 20000 + abs(q)) // (2 * abs(q))))::DECIMAL(16,0) * 0.0001)::DECIMAL(20,4) AS share_of_month
FROM ranked
