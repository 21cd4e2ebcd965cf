-- Units, lines and distinct invoices per distributor and sale month, in DuckDB SQL.
WITH clean AS ({clean_sales})
SELECT Distributor, CAST(year(SalesDate) AS INTEGER) AS Ano, CAST(month(SalesDate) AS INTEGER) AS Mes,
       CAST(sum(QTY) AS BIGINT) AS units, count(*) AS lines, count(DISTINCT Invoice_Number) AS invoices
FROM clean GROUP BY ALL
