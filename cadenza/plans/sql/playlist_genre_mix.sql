pg AS (SELECT p.playlist_id, t.genre_name, COUNT(*) AS tracks FROM dp p JOIN dim_track t ON p.track_id = t.track_id GROUP BY 1, 2)
SELECT playlist_id, genre_name, tracks, CAST(tracks AS DOUBLE) / SUM(tracks) OVER (PARTITION BY playlist_id) AS share FROM pg
