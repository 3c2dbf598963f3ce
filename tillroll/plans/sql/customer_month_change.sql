-- Monthly spend beside the previous active month's spend and the difference.
WITH monthly AS (
  SELECT customer_id, date_trunc('month', invoice_date) AS invoice_month,
         SUM(quantity * unit_price)::DECIMAL(33,3) AS cm
  FROM invoice_lines WHERE customer_id IS NOT NULL
  GROUP BY customer_id, date_trunc('month', invoice_date)
), lagged AS (
  SELECT *, LAG(cm) OVER (PARTITION BY customer_id ORDER BY invoice_month ASC NULLS LAST) AS pm
  FROM monthly
)
SELECT customer_id, invoice_month, cm AS cm_total_spend,
       COALESCE(pm, 0)::DECIMAL(33,3) AS pm_total_spend,
       COALESCE(cm - pm, 0)::DECIMAL(34,3) AS cm_pm_difference
FROM lagged
