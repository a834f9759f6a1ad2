lt AS (SELECT invoiceid, COUNT(*) AS c, SUM(unitprice * quantity) AS s FROM lines GROUP BY invoiceid),
j AS (
  SELECT i.invoiceid AS invoice_id, i.total AS header_total, CAST(COALESCE(lt.s, 0) AS DECIMAL(38,2)) AS lines_total,
         COALESCE(lt.c, 0) AS line_count
  FROM inv i LEFT JOIN lt ON i.invoiceid = lt.invoiceid WHERE i.total IS NOT NULL
)
SELECT invoice_id, header_total, lines_total, line_count, CAST(header_total - lines_total AS DECIMAL(38,2)) AS difference
FROM j WHERE header_total <> lines_total
