ph AS (
  SELECT dc.customer_id, i.invoice_id, i.total_usd, f.invoice_line_id, f.track_id, f.total_line,
         t.track_name, t.artist_name, t.genre_name
  FROM dc LEFT JOIN fi i ON dc.customer_id = i.customer_id
  LEFT JOIN fl f ON i.invoice_id = f.invoice_id
  LEFT JOIN dim_track t ON f.track_id = t.track_id
),
fav AS (
  SELECT customer_id, genre_name, s FROM (
    SELECT customer_id, genre_name, CAST(COALESCE(SUM(total_usd), 0) AS DECIMAL(38,2)) AS s,
           ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY COALESCE(SUM(total_usd), 0) DESC, genre_name) AS rn
    FROM ph WHERE genre_name IS NOT NULL GROUP BY customer_id, genre_name) WHERE rn <= 2
),
pop AS (
  SELECT genre_name, track_id, track_name, CAST(COALESCE(SUM(total_usd), 0) AS DECIMAL(38,2)) AS s
  FROM ph WHERE genre_name IS NOT NULL AND track_id IS NOT NULL AND track_name IS NOT NULL
  GROUP BY genre_name, track_id, track_name
),
owned AS (SELECT DISTINCT customer_id, track_id FROM ph WHERE track_id IS NOT NULL),
cand AS (
  SELECT f.customer_id, f.genre_name, f.s AS customer_genre_spent, p.track_id, p.track_name, p.s AS track_genre_sales,
         ROW_NUMBER() OVER (PARTITION BY f.customer_id, f.genre_name ORDER BY p.s DESC, p.track_id) AS rn
  FROM fav f JOIN pop p ON f.genre_name = p.genre_name
  WHERE NOT EXISTS (SELECT 1 FROM owned o WHERE o.customer_id = f.customer_id AND o.track_id = p.track_id)
)
SELECT customer_id, genre_name, customer_genre_spent, track_id, track_name, track_genre_sales FROM cand WHERE rn <= 3
