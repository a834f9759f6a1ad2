l AS (SELECT DISTINCT * FROM invoice_line),
c AS (
  SELECT l.*, CASE WHEN l.invoiceid NOT IN (SELECT invoiceid FROM invoice) THEN 'no_invoice'
                   WHEN l.trackid IS NULL OR l.trackid NOT IN (SELECT trackid FROM track) THEN 'no_track'
                   WHEN l.quantity IS NULL OR l.quantity <= 0 THEN 'bad_quantity' END AS reason
  FROM l
)
SELECT invoicelineid, invoiceid, trackid, unitprice, quantity, reason FROM c WHERE reason IS NOT NULL
