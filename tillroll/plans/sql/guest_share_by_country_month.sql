-- Guest lines and revenue beside all lines and revenue per country and month, with the exact guest line share.
WITH per AS (
  SELECT country, date_trunc('month', invoice_date) AS invoice_month,
         COUNT(*)::BIGINT AS lines, COUNT(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS guest_lines,
         COALESCE(SUM(quantity * unit_price), 0)::DECIMAL(33,3) AS revenue,
         COALESCE(SUM(CASE WHEN customer_id IS NULL THEN quantity * unit_price END), 0)::DECIMAL(33,3) AS guest_revenue
  FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY 1, 2
)
SELECT country, invoice_month, lines, guest_lines, revenue, guest_revenue,
       ((guest_lines::HUGEINT * 20000 + lines) // (2 * lines))::DECIMAL(10,0) * 0.0001 AS guest_line_share
FROM per
