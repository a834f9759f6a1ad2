cs AS (
  SELECT s.customerid, s.supportrepid, COUNT(i.invoiceid) AS n, SUM(i.total) AS t
  FROM shopper s LEFT JOIN inv i ON s.customerid = i.customerid GROUP BY s.customerid, s.supportrepid
)
SELECT e.employeeid AS employee_id, COUNT(cs.customerid) AS customers, COUNT(CASE WHEN cs.n > 0 THEN 1 END) AS buyers,
       CAST(COALESCE(SUM(cs.t), 0) AS DECIMAL(38,2)) AS sales_usd
FROM employee e LEFT JOIN cs ON cs.supportrepid = e.employeeid GROUP BY e.employeeid
