ph AS (
  SELECT dc.customer_id, i.invoice_id, i.total_usd, f.invoice_line_id, f.track_id, f.total_line,
         t.track_name, t.artist_name, t.genre_name
  FROM dc LEFT JOIN fi i ON dc.customer_id = i.customer_id
  LEFT JOIN fl f ON i.invoice_id = f.invoice_id
  LEFT JOIN dim_track t ON f.track_id = t.track_id
)
SELECT customer_id, genre_name, s AS total_spent FROM (
  SELECT customer_id, genre_name, CAST(COALESCE(SUM(total_usd), 0) AS DECIMAL(38,2)) AS s,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY COALESCE(SUM(total_usd), 0) DESC, genre_name) AS rn
  FROM ph WHERE genre_name IS NOT NULL GROUP BY customer_id, genre_name) WHERE rn <= 2
