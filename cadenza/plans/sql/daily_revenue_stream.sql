SELECT CAST(invoicedate AS DATE) AS invoice_day, COUNT(*) AS invoices, CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,2)) AS total_usd
FROM inv WHERE invoicedate IS NOT NULL GROUP BY 1
