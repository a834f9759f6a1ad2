d AS (SELECT DISTINCT customerid AS customer_id, CAST(invoicedate AS DATE) AS day FROM inv WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL),
g AS (SELECT customer_id, day, day - LAG(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM d)
SELECT CAST(year(day) AS INTEGER) AS year, COUNT(DISTINCT customer_id) AS reactivated_customers, COUNT(*) AS reactivations,
       AVG(CAST(gap AS DOUBLE)) AS mean_gap_days
FROM g WHERE gap > 365 GROUP BY 1
