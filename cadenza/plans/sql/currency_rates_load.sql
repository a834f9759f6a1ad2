days AS (SELECT DISTINCT CAST(invoicedate AS DATE) AS d FROM invoice WHERE invoicedate IS NOT NULL)
SELECT d AS requested_date, r.rate_date AS api_rate_date, 'USD' AS from_currency, 'ILS' AS to_currency,
       CAST(r.rate AS DECIMAL(12,6)) AS exchange_rate
FROM days ASOF JOIN ils r ON days.d >= r.rate_date
