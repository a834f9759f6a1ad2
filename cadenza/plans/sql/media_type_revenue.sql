SELECT t.mediatypeid AS media_type_id, CAST(year(f.invoice_date) AS INTEGER) AS year, COUNT(*) AS lines,
       CAST(COALESCE(SUM(f.quantity), 0) AS BIGINT) AS units, CAST(COALESCE(SUM(f.total_line), 0) AS DECIMAL(38,2)) AS revenue_usd
FROM fl f JOIN track t ON f.track_id = t.trackid
WHERE f.invoice_date IS NOT NULL GROUP BY 1, 2
