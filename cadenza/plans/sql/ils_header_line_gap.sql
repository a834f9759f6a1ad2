l AS (SELECT invoice_id, SUM(total_ils) AS s FROM fl WHERE total_ils IS NOT NULL GROUP BY invoice_id)
SELECT fi.invoice_id, fi.total_ils AS header_ils, CAST(l.s AS DECIMAL(38,2)) AS lines_ils,
       CAST(fi.total_ils - l.s AS DECIMAL(38,2)) AS gap_ils
FROM fi JOIN l ON fi.invoice_id = l.invoice_id WHERE fi.total_ils IS NOT NULL AND fi.total_ils <> l.s
