-- Recency, frequency and monetary scores 1-5 as of 2011-12-10; ties share a score.
WITH per AS (
  SELECT customer_id, MAX(invoice_date) AS last_date,
         COUNT(DISTINCT CASE WHEN NOT starts_with(invoice_no, 'C') THEN invoice_no END)::BIGINT AS frequency,
         SUM(quantity * unit_price)::DECIMAL(33,3) AS monetary
  FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
), scored AS (
  SELECT customer_id, (DATE '2011-12-10' - CAST(last_date AS DATE))::INTEGER AS recency_days, frequency, monetary,
         RANK() OVER (ORDER BY monetary ASC NULLS FIRST) - 1 AS m_below,
         RANK() OVER (ORDER BY frequency ASC) - 1 AS f_below,
         RANK() OVER (ORDER BY CAST(last_date AS DATE) ASC) - 1 AS r_above,
         COUNT(*) OVER () AS n
  FROM per WHERE last_date IS NOT NULL
)
SELECT customer_id, recency_days, frequency, monetary,
       (1 + (5 * r_above) // n)::INTEGER AS r_score,
       (1 + (5 * f_below) // n)::INTEGER AS f_score,
       (1 + (5 * m_below) // n)::INTEGER AS m_score,
       CAST(1 + (5 * r_above) // n AS VARCHAR) || CAST(1 + (5 * f_below) // n AS VARCHAR) || CAST(1 + (5 * m_below) // n AS VARCHAR) AS rfm_code
FROM scored
