gy AS (
  SELECT CAST(year(f.invoice_date) AS INTEGER) AS year, t.genre_name, CAST(COALESCE(SUM(f.total_line), 0) AS DECIMAL(38,2)) AS revenue_usd
  FROM fl f JOIN dim_track t ON f.track_id = t.track_id
  WHERE f.invoice_date IS NOT NULL AND t.genre_name IS NOT NULL GROUP BY 1, 2
)
SELECT year, genre_name, revenue_usd,
       CASE WHEN SUM(revenue_usd) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE CAST(revenue_usd AS DOUBLE) / CAST(SUM(revenue_usd) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM gy
