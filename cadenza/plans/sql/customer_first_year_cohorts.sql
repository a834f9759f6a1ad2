d AS (
  SELECT customerid AS customer_id, CAST(year(invoicedate) AS INTEGER) AS y, total FROM inv
  WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL
),
c AS (SELECT customer_id, MIN(y) AS cohort_year FROM d GROUP BY customer_id),
sz AS (SELECT cohort_year, COUNT(*) AS cohort_size FROM c GROUP BY cohort_year)
SELECT c.cohort_year, d.y AS activity_year, sz.cohort_size, COUNT(DISTINCT d.customer_id) AS active_customers,
       CAST(COALESCE(SUM(d.total), 0) AS DECIMAL(38,2)) AS revenue_usd
FROM d JOIN c ON d.customer_id = c.customer_id JOIN sz ON c.cohort_year = sz.cohort_year
GROUP BY c.cohort_year, d.y, sz.cohort_size
