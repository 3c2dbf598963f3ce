-- Monthly revenue per country beside the same month a year earlier, change and exact percent.
WITH monthly AS (
  SELECT country, date_trunc('month', invoice_date) AS invoice_month, SUM(quantity * unit_price)::DECIMAL(33,3) AS revenue
  FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY 1, 2
), joined AS (
  SELECT m.country, m.invoice_month, m.revenue, p.revenue AS prior_year_revenue
  FROM monthly m LEFT JOIN monthly p
    ON m.country IS NOT DISTINCT FROM p.country AND p.invoice_month = m.invoice_month - INTERVAL 12 MONTH
), scaled AS (
  SELECT *, ((revenue - prior_year_revenue) * 100000)::HUGEINT AS p, NULLIF((prior_year_revenue * 1000)::HUGEINT, 0) AS q
  FROM joined
)
SELECT country, invoice_month, revenue, prior_year_revenue,
       (revenue - prior_year_revenue)::DECIMAL(34,3) AS yoy_change,
       ((sign(p) * sign(q) * ((abs(p) * 200 + abs(q)) // (2 * abs(q))))::DECIMAL(22,0) * 0.01)::DECIMAL(24,2) AS yoy_pct
FROM scaled
