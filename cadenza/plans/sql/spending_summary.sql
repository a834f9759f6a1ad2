spend AS (
  SELECT customer_id, CAST(COALESCE(SUM(total_usd), 0) AS DECIMAL(38,2)) AS total_usd,
         CAST(COALESCE(SUM(total_ils), 0) AS DECIMAL(38,2)) AS total_ils
  FROM fi WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT COUNT(*) AS count, AVG(CAST(total_usd AS DOUBLE)) AS mean, stddev_samp(CAST(total_usd AS DOUBLE)) AS std,
       CAST(MIN(total_usd) AS DOUBLE) AS min, quantile_cont(CAST(total_usd AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(total_usd AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(total_usd AS DOUBLE), 0.75) AS p75,
       CAST(MAX(total_usd) AS DOUBLE) AS max
FROM spend
