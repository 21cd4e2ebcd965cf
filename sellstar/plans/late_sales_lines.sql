-- Lines dated before the batch week (2025-09-29), per distributor and month, in DuckDB SQL.
WITH clean AS ({clean_sales})
SELECT Distributor, CAST(year(SalesDate) AS INTEGER) AS Ano, CAST(month(SalesDate) AS INTEGER) AS Mes,
       count(*) AS lines, CAST(sum(QTY) AS BIGINT) AS units,
       CAST(DATE '2025-09-29' - min(SalesDate) AS INTEGER) AS days_late_max
FROM clean WHERE SalesDate < DATE '2025-09-29' GROUP BY ALL
