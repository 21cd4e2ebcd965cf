-- Each distributor's share of the month's units, in DuckDB SQL.
WITH clean AS ({clean_sales}),
per AS (
  SELECT CAST(year(SalesDate) AS INTEGER) AS Ano, CAST(month(SalesDate) AS INTEGER) AS Mes,
         Distributor, CAST(sum(QTY) AS BIGINT) AS units
  FROM clean GROUP BY ALL
)
SELECT Ano, Mes, Distributor, units,
       CASE WHEN sum(units) OVER (PARTITION BY Ano, Mes) <> 0
            THEN units / sum(units) OVER (PARTITION BY Ano, Mes) END AS share
FROM per
