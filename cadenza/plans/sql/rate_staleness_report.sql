days AS (SELECT CAST(invoicedate AS DATE) AS d, COUNT(*) AS invoices FROM inv WHERE invoicedate IS NOT NULL GROUP BY 1),
r AS (SELECT days.d, days.invoices, ils.rate_date FROM days ASOF LEFT JOIN ils ON days.d >= ils.rate_date)
SELECT d AS invoice_day, rate_date, CAST(d - rate_date AS INTEGER) AS stale_days, invoices FROM r
WHERE rate_date IS NULL OR rate_date < d
