-- Share of known-customer revenue held by the top tenth of customers per country (4 places, exact).
WITH totals AS (
  SELECT country, customer_id, SUM(quantity * unit_price) AS t
  FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY country, customer_id
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY t DESC) AS pos, COUNT(*) OVER (PARTITION BY country) AS n
  FROM totals WHERE t IS NOT NULL
), per AS (
  SELECT country, MAX(n)::BIGINT AS customers, SUM(t) AS total_revenue,
         SUM(CASE WHEN pos <= (n + 9) // 10 THEN t END) AS top_sum
  FROM ranked GROUP BY country
), scaled AS (
  SELECT *, (top_sum * 1000)::HUGEINT AS p, NULLIF((total_revenue * 1000)::HUGEINT, 0) AS q FROM per
)
SELECT country, customers, total_revenue::DECIMAL(38,3) AS total_revenue, ((customers + 9) // 10)::BIGINT AS top_customers,
       ((sign(p) * sign(q) * ((abs(p) * 20000 + abs(q)) // (2 * abs(q))))::DECIMAL(30,0) * 0.0001)::DECIMAL(20,4) AS top_share
FROM scaled
