days AS (SELECT DISTINCT CAST(invoicedate AS DATE) AS d FROM invoice WHERE invoicedate IS NOT NULL),
pairs AS (SELECT DISTINCT base, quote FROM fx_rate),
rates AS (SELECT DISTINCT base, quote, rate_date, rate FROM fx_rate),
day_pairs AS (SELECT d, base, quote FROM days, pairs)
SELECT dp.d AS rate_day, dp.base, dp.quote, r.rate_date, CAST(r.rate AS DECIMAL(12,6)) AS rate
FROM day_pairs dp ASOF JOIN rates r ON dp.base = r.base AND dp.quote = r.quote AND dp.d >= r.rate_date
