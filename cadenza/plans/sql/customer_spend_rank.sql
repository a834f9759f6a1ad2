s AS (SELECT customerid AS customer_id, CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,2)) AS total_usd FROM inv WHERE customerid IS NOT NULL GROUP BY 1)
SELECT customer_id, total_usd, RANK() OVER (ORDER BY total_usd DESC) AS spend_rank,
       CAST(RANK() OVER (ORDER BY total_usd DESC) AS DOUBLE) / COUNT(*) OVER () AS top_share
FROM s
