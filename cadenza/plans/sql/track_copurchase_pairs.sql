b AS (SELECT DISTINCT invoice_id, track_id FROM fl WHERE track_id IS NOT NULL)
SELECT x.track_id AS track_a, y.track_id AS track_b, COUNT(*) AS invoices
FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.track_id < y.track_id
GROUP BY 1, 2 HAVING COUNT(*) >= 2
