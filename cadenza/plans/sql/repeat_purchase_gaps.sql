d AS (
  SELECT customerid AS customer_id, CAST(invoicedate AS DATE) AS day FROM inv WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL
),
g AS (SELECT customer_id, day, day - LAG(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM d)
SELECT customer_id, COUNT(*) AS invoices, CAST(MAX(day) - MIN(day) AS DOUBLE) / (COUNT(*) - 1) AS mean_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2
