SELECT genre_name, COUNT(*) AS track_count FROM dim_track WHERE genre_name IS NOT NULL
GROUP BY genre_name ORDER BY track_count DESC, genre_name LIMIT 5
