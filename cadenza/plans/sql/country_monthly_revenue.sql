SELECT billing_country, CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       COUNT(*) AS invoices, CAST(COALESCE(SUM(total_usd), 0) AS DECIMAL(38,2)) AS total_usd,
       CAST(COALESCE(SUM(total_ils), 0) AS DECIMAL(38,2)) AS total_ils
FROM fi WHERE invoice_date IS NOT NULL GROUP BY 1, 2, 3
