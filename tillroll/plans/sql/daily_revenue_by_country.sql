-- Net revenue per country and day with a trailing seven-calendar-day sum.
WITH daily AS (
  SELECT country, CAST(invoice_date AS DATE) AS invoice_day, SUM(quantity * unit_price)::DECIMAL(33,3) AS revenue
  FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY 1, 2
)
SELECT country, invoice_day, revenue,
       SUM(revenue) OVER (PARTITION BY country ORDER BY invoice_day
                          RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)::DECIMAL(38,3) AS revenue_7d
FROM daily
