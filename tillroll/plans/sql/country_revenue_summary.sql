-- Monthly revenue per country with centred mean, running total and exact share of the country total.
WITH monthly AS (
  SELECT country, date_trunc('month', invoice_date) AS invoice_month,
         SUM(quantity * unit_price)::DECIMAL(33,3) AS monthly_revenue
  FROM invoice_lines GROUP BY country, date_trunc('month', invoice_date)
), framed AS (
  SELECT *,
         (SUM(monthly_revenue) OVER (PARTITION BY country ORDER BY invoice_month ASC NULLS LAST
                                     ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) * 1000)::HUGEINT AS s3,
         NULLIF(COUNT(monthly_revenue) OVER (PARTITION BY country ORDER BY invoice_month ASC NULLS LAST
                                             ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING), 0)::HUGEINT AS c3,
         SUM(monthly_revenue) OVER (PARTITION BY country ORDER BY invoice_month ASC NULLS LAST
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38,3) AS cumulative_revenue,
         (monthly_revenue * 100000)::HUGEINT AS p,
         NULLIF((SUM(monthly_revenue) OVER (PARTITION BY country) * 1000)::HUGEINT, 0) AS q
  FROM monthly
), shares AS (
  SELECT *,
         ((sign(p) * sign(q) * ((abs(p) * 200 + abs(q)) // (2 * abs(q))))::DECIMAL(22,0) * 0.01)::DECIMAL(24,2) AS pct
  FROM framed
)
-- means and shares are rounded half away from zero in integer arithmetic
SELECT country, invoice_month, monthly_revenue,
       ((sign(s3) * ((abs(s3) * 200 + 1000 * c3) // (2000 * c3)))::DECIMAL(32,0) * 0.01)::DECIMAL(34,2) AS centered_moving_avg,
       cumulative_revenue,
       pct AS pct_of_total_revenue,
       CAST(pct AS VARCHAR) || '%' AS pct_of_total_revenue_txt
FROM shares
