SELECT dc.customer_id, i.invoice_id, i.total_usd, f.invoice_line_id, f.track_id, f.total_line,
       t.track_name, t.artist_name, t.genre_name
FROM dc LEFT JOIN fi i ON dc.customer_id = i.customer_id
LEFT JOIN fl f ON i.invoice_id = f.invoice_id
LEFT JOIN dim_track t ON f.track_id = t.track_id
