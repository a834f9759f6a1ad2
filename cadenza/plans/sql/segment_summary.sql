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
),
labels AS (SELECT * FROM (VALUES ('Low', 1), ('Medium', 2), ('High', 3), ('VIP', 4)) AS v(spending_category, ord))
SELECT l.spending_category, COUNT(s.customer_id) AS customer_count, CAST(COALESCE(SUM(s.total_usd), 0) AS DECIMAL(38,2)) AS total_usd,
       CASE WHEN COUNT(s.customer_id) = 0 THEN NULL ELSE CAST(SUM(s.total_usd) AS DOUBLE) / COUNT(s.customer_id) END AS average_spent_per_customer
FROM labels l LEFT JOIN seg s ON l.spending_category = s.spending_category GROUP BY l.spending_category
