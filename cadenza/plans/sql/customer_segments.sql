spend AS (
  SELECT customer_id, CAST(COALESCE(SUM(total_usd), 0) AS DECIMAL(38,2)) AS total_usd,
         CAST(COALESCE(SUM(total_ils), 0) AS DECIMAL(38,2)) AS total_ils
  FROM fi WHERE customer_id IS NOT NULL GROUP BY customer_id
),
seg AS (
  SELECT customer_id, total_usd, total_ils,
         CASE WHEN total_usd >= 0 AND total_usd <= 10 THEN 'Low' WHEN total_usd > 10 AND total_usd <= 20 THEN 'Medium'
              WHEN total_usd > 20 AND total_usd <= 30 THEN 'High' WHEN total_usd > 30 THEN 'VIP' END AS spending_category
  FROM spend
)
SELECT * FROM seg
