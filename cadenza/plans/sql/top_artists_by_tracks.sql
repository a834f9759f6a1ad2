SELECT artist_name, COUNT(*) AS track_count FROM dim_track WHERE artist_name IS NOT NULL
GROUP BY artist_name ORDER BY track_count DESC, artist_name LIMIT 5
