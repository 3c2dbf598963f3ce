-- Monthly revenue per country beside the revenue of its first and last active month.
WITH monthly AS (
  SELECT country, date_trunc('month', invoice_date) AS invoice_month,
         SUM(quantity * unit_price)::DECIMAL(33,3) AS monthly_revenue
  FROM invoice_lines GROUP BY country, date_trunc('month', invoice_date)
)
SELECT country, invoice_month, monthly_revenue,
       FIRST_VALUE(monthly_revenue) OVER w AS first_month_revenue,
       LAST_VALUE(monthly_revenue) OVER w AS last_month_revenue
FROM monthly
WINDOW w AS (PARTITION BY country ORDER BY invoice_month ASC NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
