-- Monthly spend and its exact mean over this and up to two earlier active months (2 places).
WITH monthly AS (
  SELECT customer_id, date_trunc('month', invoice_date) AS invoice_month,
         SUM(quantity * unit_price)::DECIMAL(33,3) AS monthly_spending
  FROM invoice_lines WHERE customer_id IS NOT NULL
  GROUP BY customer_id, date_trunc('month', invoice_date)
), framed AS (
  SELECT *,
         (SUM(monthly_spending) OVER w * 1000)::HUGEINT AS s,
         NULLIF(COUNT(monthly_spending) OVER w, 0)::HUGEINT AS c
  FROM monthly
  WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_month ASC NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
-- mean = s / (1000 c), rounded half away from zero to 2 places in integer arithmetic
SELECT customer_id, invoice_month, monthly_spending,
       ((sign(s) * ((abs(s) * 200 + 1000 * c) // (2000 * c)))::DECIMAL(32,0) * 0.01)::DECIMAL(34,2) AS moving_avg_3month
FROM framed
