-- Daily spend per known customer and its sum over this and the next seven active days.
WITH daily AS (
  SELECT customer_id, date_trunc('day', invoice_date) AS invoice_day,
         SUM(quantity * unit_price)::DECIMAL(33,3) AS daily_spend
  FROM invoice_lines WHERE customer_id IS NOT NULL
  GROUP BY customer_id, date_trunc('day', invoice_date)
)
SELECT customer_id, invoice_day, daily_spend,
       SUM(daily_spend) OVER (PARTITION BY customer_id ORDER BY invoice_day ASC NULLS LAST
                              ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)::DECIMAL(38,3) AS total_spend_8days_fwd
FROM daily
