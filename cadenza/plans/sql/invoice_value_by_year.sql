SELECT CAST(year(invoicedate) AS INTEGER) AS year, COUNT(*) AS count, AVG(CAST(total AS DOUBLE)) AS mean,
       stddev_samp(CAST(total AS DOUBLE)) AS std, CAST(MIN(total) AS DOUBLE) AS min,
       quantile_cont(CAST(total AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(total AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(total AS DOUBLE), 0.75) AS p75, CAST(MAX(total) AS DOUBLE) AS max
FROM inv WHERE invoicedate IS NOT NULL AND total IS NOT NULL GROUP BY 1
