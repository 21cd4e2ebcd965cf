-- Lines, units, parts, date range and returns per distributor invoice, in DuckDB SQL.
WITH clean AS ({clean_sales})
SELECT Distributor, Invoice_Number, count(*) AS lines, CAST(sum(QTY) AS BIGINT) AS units,
       count(DISTINCT PN) AS parts, min(SalesDate) AS first_date, max(SalesDate) AS last_date,
       count(*) FILTER (WHERE QTY < 0) AS returns
FROM clean GROUP BY ALL
