-- Distinct purchase days per known customer and the mean days between them (2 places, exact).
WITH days AS (
  SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS d
  FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
), spans AS (
  SELECT customer_id, COUNT(*)::BIGINT AS purchase_days, MIN(d) AS first_day, MAX(d) AS last_day FROM days GROUP BY customer_id
)
SELECT customer_id, purchase_days, first_day, last_day,
       CASE WHEN purchase_days > 1 THEN
         (((last_day - first_day)::HUGEINT * 200 + (purchase_days - 1)) // (2 * (purchase_days - 1)))::DECIMAL(18,0) * 0.01
       END::DECIMAL(20,2) AS mean_gap_days
FROM spans
