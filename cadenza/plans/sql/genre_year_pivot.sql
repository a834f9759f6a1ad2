gy AS (
  SELECT t.genre_name, CAST(year(f.invoice_date) AS INTEGER) AS year, CAST(COALESCE(SUM(f.total_line), 0) AS DECIMAL(38,2)) AS v
  FROM fl f JOIN dim_track t ON f.track_id = t.track_id
  WHERE f.invoice_date IS NOT NULL AND t.genre_name IS NOT NULL GROUP BY 1, 2
)
SELECT genre_name,
  MAX(CASE WHEN year = 2016 THEN v END) AS "2016", MAX(CASE WHEN year = 2017 THEN v END) AS "2017",
  MAX(CASE WHEN year = 2018 THEN v END) AS "2018", MAX(CASE WHEN year = 2019 THEN v END) AS "2019",
  MAX(CASE WHEN year = 2020 THEN v END) AS "2020", MAX(CASE WHEN year = 2021 THEN v END) AS "2021",
  MAX(CASE WHEN year = 2022 THEN v END) AS "2022", MAX(CASE WHEN year = 2023 THEN v END) AS "2023"
FROM gy GROUP BY genre_name
