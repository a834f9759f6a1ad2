ar AS (
  SELECT t.genre_name, t.artist_name, CAST(COALESCE(SUM(f.total_line), 0) AS DECIMAL(38,2)) AS revenue_usd
  FROM fl f JOIN dim_track t ON f.track_id = t.track_id
  WHERE t.genre_name IS NOT NULL AND t.artist_name IS NOT NULL GROUP BY 1, 2
)
SELECT genre_name, artist_name, revenue_usd, CAST(RANK() OVER (PARTITION BY genre_name ORDER BY revenue_usd DESC) AS INTEGER) AS artist_rank FROM ar
