emp AS (SELECT employeeid AS id, reportsto AS parent FROM employee),
anc AS (
  SELECT id AS member, id AS boss FROM emp
  UNION
  SELECT a.member, e.parent FROM anc a JOIN emp e ON a.boss = e.id WHERE e.parent IS NOT NULL AND e.parent IN (SELECT id FROM emp)
),
rep_sales AS (
  SELECT s.supportrepid AS member, SUM(i.total) AS t FROM shopper s JOIN inv i ON i.customerid = s.customerid
  WHERE s.supportrepid IS NOT NULL GROUP BY s.supportrepid
)
SELECT a.boss AS employee_id, COUNT(DISTINCT a.member) AS team_size, CAST(COALESCE(SUM(r.t), 0) AS DECIMAL(38,2)) AS team_sales_usd
FROM anc a LEFT JOIN rep_sales r ON a.member = r.member GROUP BY a.boss
