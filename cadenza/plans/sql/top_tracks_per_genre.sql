tr AS (
  SELECT t.genre_name, t.track_id, t.track_name, CAST(COALESCE(SUM(f.total_line), 0) AS DECIMAL(38,2)) AS revenue_usd
  FROM fl f JOIN dim_track t ON f.track_id = t.track_id WHERE t.genre_name IS NOT NULL GROUP BY 1, 2, 3
),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY genre_name ORDER BY revenue_usd DESC, track_id) AS INTEGER) AS position FROM tr)
SELECT genre_name, position, track_id, track_name, revenue_usd FROM r WHERE position <= 10
