-- Units per fiscal week with the running total within the year, in DuckDB SQL.
WITH w AS (
  SELECT d.Ano, d.Semana_Fiscal, CAST(sum(f.QTY) AS BIGINT) AS units
  FROM star_fact f JOIN star_date d ON f.data_key = d.data_key GROUP BY ALL
)
SELECT Ano, Semana_Fiscal, units,
       CAST(sum(units) OVER (PARTITION BY Ano ORDER BY Semana_Fiscal NULLS LAST
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS units_to_date
FROM w
