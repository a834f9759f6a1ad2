SELECT artist_name, COUNT(DISTINCT album_id) AS albums_count FROM dim_track WHERE artist_name IS NOT NULL
GROUP BY artist_name ORDER BY albums_count DESC, artist_name LIMIT 5
