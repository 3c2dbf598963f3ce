-- Monthly spend beside the customer's exact interpolated median month (2 places).
WITH monthly AS (
  SELECT customer_id, date_trunc('month', invoice_date) AS invoice_month,
         SUM(quantity * unit_price)::DECIMAL(33,3) AS monthly_spending
  FROM invoice_lines WHERE customer_id IS NOT NULL
  GROUP BY customer_id, date_trunc('month', invoice_date)
), numbered AS (
  SELECT *,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY monthly_spending ASC NULLS LAST) AS pos,
         COUNT(monthly_spending) OVER (PARTITION BY customer_id) AS n
  FROM monthly
), middle AS (
  SELECT customer_id,
         (SUM(monthly_spending) * 1000)::HUGEINT AS s,
         COUNT(*)::HUGEINT AS c
  FROM numbered
  WHERE monthly_spending IS NOT NULL AND pos IN ((n + 1) // 2, (n + 2) // 2)
  GROUP BY customer_id
)
-- median = s / (1000 c), c being 1 or 2, rounded half away from zero to 2 places
SELECT m.customer_id, m.invoice_month, m.monthly_spending,
       ((sign(d.s) * ((abs(d.s) * 200 + 1000 * d.c) // (2000 * d.c)))::DECIMAL(21,0) * 0.01)::DECIMAL(23,2) AS median_monthly_spend
FROM monthly m LEFT JOIN middle d ON m.customer_id = d.customer_id
