-- Every calendar month from first to last active month per customer, zero-filled, with a 3-month mean.
WITH monthly AS (
  SELECT customer_id, date_trunc('month', invoice_date) AS invoice_month, SUM(quantity * unit_price) AS spend
  FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
  GROUP BY customer_id, date_trunc('month', invoice_date)
), spans AS (
  SELECT customer_id, MIN(invoice_month) AS a, MAX(invoice_month) AS b FROM monthly GROUP BY customer_id
), calendar AS (
  SELECT customer_id, unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS invoice_month FROM spans
), filled AS (
  SELECT c.customer_id, c.invoice_month, COALESCE(m.spend, 0)::DECIMAL(33,3) AS monthly_spend,
         (m.customer_id IS NOT NULL) AS is_active
  FROM calendar c LEFT JOIN monthly m ON c.customer_id = m.customer_id AND c.invoice_month = m.invoice_month
), framed AS (
  SELECT *, (SUM(monthly_spend) OVER w * 1000)::HUGEINT AS s, COUNT(*) OVER w AS c
  FROM filled
  WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT customer_id, invoice_month, monthly_spend, is_active,
       ((sign(s) * ((abs(s) * 200 + 1000 * c) // (2000 * c)))::DECIMAL(32,0) * 0.01)::DECIMAL(34,2) AS rolling_3month_avg
FROM framed
