SELECT DISTINCT CAST(invoicedate AS DATE) AS rate_date FROM invoice
