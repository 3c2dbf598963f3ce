-- Amendments naming a line_id that no loaded line has.
SELECT * FROM line_amendments a
WHERE NOT EXISTS (SELECT 1 FROM invoice_lines l WHERE l.line_id = a.line_id)
