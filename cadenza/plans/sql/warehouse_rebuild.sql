counts AS (
  SELECT 'dim_currency' AS table_name, (SELECT COUNT(DISTINCT CAST(invoicedate AS DATE)) FROM invoice WHERE CAST(invoicedate AS DATE) >= (SELECT MIN(rate_date) FROM ils)) AS row_count
  UNION ALL SELECT 'dim_customer', (SELECT COUNT(*) FROM dc)
  UNION ALL SELECT 'dim_track', (SELECT COUNT(*) FROM dim_track)
  UNION ALL SELECT 'dim_employee', (SELECT COUNT(*) FROM de)
  UNION ALL SELECT 'dim_playlist', (SELECT COUNT(*) FROM dp)
  UNION ALL SELECT 'fact_invoice', (SELECT COUNT(*) FROM fi)
  UNION ALL SELECT 'fact_invoice_line', (SELECT COUNT(*) FROM fl)
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM counts
