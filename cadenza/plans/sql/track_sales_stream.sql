SELECT trackid AS track_id, COUNT(*) AS lines, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units
FROM lines WHERE trackid IS NOT NULL GROUP BY trackid
