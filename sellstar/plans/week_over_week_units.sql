-- Units per product type and week with the change from the type's previous week, in DuckDB SQL.
WITH w AS (
  SELECT p.Type, d.Ano, d.Semana_Fiscal, CAST(sum(f.QTY) AS BIGINT) AS units
  FROM star_fact f JOIN star_date d ON f.data_key = d.data_key
  LEFT JOIN star_product p ON f.produto_key = p.produto_key
  GROUP BY ALL
)
SELECT Type, Ano, Semana_Fiscal, units,
       lag(units) OVER (PARTITION BY Type ORDER BY Ano NULLS LAST, Semana_Fiscal NULLS LAST) AS prev_units,
       units - lag(units) OVER (PARTITION BY Type ORDER BY Ano NULLS LAST, Semana_Fiscal NULLS LAST) AS change
FROM w
