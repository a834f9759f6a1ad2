emp AS (SELECT employeeid AS id, CASE WHEN reportsto IN (SELECT employeeid FROM employee) THEN reportsto END AS parent FROM employee),
walk AS (
  SELECT id, id AS cur, parent AS nxt, 0 AS steps FROM emp
  UNION ALL
  SELECT w.id, e.id, e.parent, w.steps + 1 FROM walk w JOIN emp e ON w.nxt = e.id WHERE w.steps <= (SELECT COUNT(*) FROM emp)
),
ends AS (SELECT id, cur AS top_id, steps FROM walk WHERE nxt IS NULL)
SELECT e.id AS employee_id, ends.top_id, CAST(ends.steps AS INTEGER) AS depth FROM emp e LEFT JOIN ends ON e.id = ends.id
