-- Units per product type within each distributor, with the type's share, in DuckDB SQL.
WITH clean AS ({clean_sales}),
per AS (
  SELECT Distributor, Type, CAST(sum(QTY) AS BIGINT) AS units, count(*) AS lines
  FROM clean GROUP BY ALL
)
SELECT Distributor, Type, units, lines,
       CASE WHEN sum(units) OVER (PARTITION BY Distributor) <> 0
            THEN units / sum(units) OVER (PARTITION BY Distributor) END AS share
FROM per
