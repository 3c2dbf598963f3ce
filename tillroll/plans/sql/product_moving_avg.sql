-- Monthly net quantity per stock code and its exact mean with the previous active month (units).
WITH monthly AS (
  SELECT stock_code, MAX(description) AS description, date_trunc('month', invoice_date) AS invoice_month,
         SUM(quantity)::BIGINT AS qty_sold
  FROM invoice_lines WHERE description IS NOT NULL
  GROUP BY stock_code, date_trunc('month', invoice_date)
), framed AS (
  SELECT *,
         (SUM(qty_sold) OVER w)::HUGEINT AS s,
         NULLIF(COUNT(qty_sold) OVER w, 0)::HUGEINT AS c
  FROM monthly
  WINDOW w AS (PARTITION BY stock_code ORDER BY invoice_month ASC NULLS LAST ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
)
-- mean = s / c, rounded half away from zero to units in integer arithmetic
SELECT stock_code, description, invoice_month, qty_sold,
       (sign(s) * ((abs(s) * 2 + c) // (2 * c)))::DECIMAL(24,0) AS moving_avg_2month
FROM framed
