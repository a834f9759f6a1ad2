SELECT genre_name, COUNT(*) AS tracks, AVG(CAST(duration_seconds AS DOUBLE)) AS mean_seconds,
       MIN(duration_seconds) AS min_seconds, quantile_cont(CAST(duration_seconds AS DOUBLE), 0.5) AS median_seconds,
       MAX(duration_seconds) AS max_seconds
FROM dim_track WHERE genre_name IS NOT NULL AND duration_seconds IS NOT NULL GROUP BY genre_name
