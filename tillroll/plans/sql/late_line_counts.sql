-- Lines per invoice day and delay band, with the largest delay in hours (2 places, exact).
WITH d AS (
  SELECT CAST(invoice_date AS DATE) AS invoice_day, (epoch_us(ingested_at) - epoch_us(invoice_date))::HUGEINT AS us
  FROM invoice_lines WHERE invoice_date IS NOT NULL
), banded AS (
  SELECT invoice_day, us,
         CASE WHEN us < 0 THEN 'early' WHEN us < 3600000000 THEN 'under_1h' WHEN us < 86400000000 THEN 'under_1d'
              WHEN us < 604800000000 THEN 'under_7d' ELSE 'late' END AS band
  FROM d
), per AS (
  SELECT invoice_day, band, COUNT(*)::BIGINT AS lines, MAX(us) AS mx FROM banded GROUP BY 1, 2
)
-- hours = us / 3,600,000,000, rounded half away from zero to 2 places
SELECT invoice_day, band, lines,
       ((sign(mx) * ((abs(mx) * 200 + 3600000000) // 7200000000))::DECIMAL(18,0) * 0.01)::DECIMAL(20,2) AS max_delay_hours
FROM per
