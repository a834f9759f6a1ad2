cy AS (
  SELECT billingcountry AS country, CAST(year(invoicedate) AS INTEGER) AS sales_year, CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,2)) AS s
  FROM inv WHERE invoicedate IS NOT NULL AND billingcountry IS NOT NULL GROUP BY 1, 2
),
g AS (SELECT *, LAG(s) OVER (PARTITION BY country ORDER BY sales_year) AS prev FROM cy),
p AS (SELECT *, CAST((s - prev) * 100 AS HUGEINT) * 10000 AS num, CAST(prev * 100 AS HUGEINT) AS den FROM g)
SELECT country, sales_year, s AS sales_usd, CAST(prev AS DECIMAL(38,2)) AS previous_year_sales_usd, CASE WHEN den = 0 THEN NULL ELSE CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS percent_growth FROM p
