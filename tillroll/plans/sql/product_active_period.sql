-- Per stock code: greatest description, first and last sale and elapsed days (2 places).
WITH spans AS (
  SELECT stock_code, MAX(description) AS description,
         MIN(invoice_date) AS first_sold, MAX(invoice_date) AS last_sold
  FROM invoice_lines WHERE description IS NOT NULL
  GROUP BY stock_code
), secs AS (
  SELECT *, (epoch_us(last_sold) - epoch_us(first_sold))::HUGEINT AS us FROM spans
)
-- days = us / 86,400,000,000, rounded half away from zero to 2 places in integer arithmetic
SELECT stock_code, description, first_sold, last_sold,
       ((sign(us) * ((abs(us) * 200 + 86400000000) // 172800000000))::DECIMAL(22,0) * 0.01)::DECIMAL(24,2) AS active_days
FROM secs
