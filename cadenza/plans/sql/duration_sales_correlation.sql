per_track AS (
  SELECT t.track_id, t.track_name, t.duration_seconds, COALESCE(SUM(f.total_line), 0) AS s
  FROM dim_track t LEFT JOIN fl f ON t.track_id = f.track_id GROUP BY t.track_id, t.track_name, t.duration_seconds
),
g AS (
  SELECT track_name, duration_seconds, CAST(SUM(s) AS DOUBLE) AS sales
  FROM per_track WHERE track_name IS NOT NULL AND duration_seconds IS NOT NULL GROUP BY track_name, duration_seconds
)
SELECT CASE WHEN COUNT(*) < 2 OR stddev_samp(duration_seconds) = 0 OR stddev_samp(sales) = 0 THEN NULL
            ELSE corr(CAST(duration_seconds AS DOUBLE), sales) END AS correlation FROM g
