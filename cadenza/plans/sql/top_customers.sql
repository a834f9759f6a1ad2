spend AS (
  SELECT customer_id, CAST(COALESCE(SUM(total_usd), 0) AS DECIMAL(38,2)) AS total_usd,
         CAST(COALESCE(SUM(total_ils), 0) AS DECIMAL(38,2)) AS total_ils
  FROM fi WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY total_usd DESC, customer_id LIMIT 5
)
SELECT dc.first_name || ' ' || dc.last_name AS full_name, s.total_usd, s.total_ils
FROM spend s JOIN dc ON s.customer_id = dc.customer_id
