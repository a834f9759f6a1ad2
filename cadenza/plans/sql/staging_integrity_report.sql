checks AS (
  SELECT 'line_without_invoice' AS check_name, (SELECT COUNT(*) FROM (SELECT DISTINCT invoicelineid, invoiceid FROM invoice_line) l WHERE l.invoiceid NOT IN (SELECT invoiceid FROM invoice)) AS bad_rows
  UNION ALL SELECT 'line_unknown_track', (SELECT COUNT(*) FROM (SELECT DISTINCT invoicelineid, trackid FROM invoice_line) l WHERE l.trackid IS NULL OR l.trackid NOT IN (SELECT trackid FROM track))
  UNION ALL SELECT 'line_bad_quantity', (SELECT COUNT(*) FROM (SELECT DISTINCT invoicelineid, quantity FROM invoice_line) l WHERE l.quantity IS NULL OR l.quantity <= 0)
  UNION ALL SELECT 'invoice_unknown_customer', (SELECT COUNT(*) FROM (SELECT DISTINCT invoiceid, customerid FROM invoice) i WHERE i.customerid IS NULL OR i.customerid NOT IN (SELECT customerid FROM shopper))
  UNION ALL SELECT 'invoice_null_date', (SELECT COUNT(*) FROM (SELECT DISTINCT invoiceid, invoicedate FROM invoice) i WHERE i.invoicedate IS NULL)
  UNION ALL SELECT 'invoice_repeated', (SELECT COUNT(*) - COUNT(DISTINCT invoiceid) FROM invoice)
  UNION ALL SELECT 'line_repeated', (SELECT COUNT(*) - COUNT(DISTINCT invoicelineid) FROM invoice_line)
  UNION ALL SELECT 'shopper_unknown_rep', (SELECT COUNT(*) FROM shopper WHERE supportrepid IS NOT NULL AND supportrepid NOT IN (SELECT employeeid FROM employee))
  UNION ALL SELECT 'track_unknown_album', (SELECT COUNT(*) FROM track WHERE albumid NOT IN (SELECT albumid FROM album))
  UNION ALL SELECT 'track_unknown_genre', (SELECT COUNT(*) FROM track WHERE genreid IS NULL OR genreid NOT IN (SELECT genreid FROM genre))
  UNION ALL SELECT 'album_unknown_artist', (SELECT COUNT(*) FROM album WHERE artistid NOT IN (SELECT artistid FROM artist))
  UNION ALL SELECT 'employee_unknown_manager', (SELECT COUNT(*) FROM employee WHERE reportsto IS NOT NULL AND reportsto NOT IN (SELECT employeeid FROM employee))
  UNION ALL SELECT 'employee_unknown_department', (SELECT COUNT(*) FROM employee WHERE departmentid IS NOT NULL AND departmentid NOT IN (SELECT department_id FROM department))
  UNION ALL SELECT 'playlist_unknown_track', (SELECT COUNT(*) FROM (SELECT DISTINCT playlistid, trackid FROM playlist_track) p WHERE p.trackid NOT IN (SELECT trackid FROM track))
)
SELECT check_name, CAST(bad_rows AS BIGINT) AS bad_rows FROM checks
