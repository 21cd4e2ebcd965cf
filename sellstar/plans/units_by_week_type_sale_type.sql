-- Units and lines by fiscal year, week, product type and sale type, in DuckDB SQL.
-- Each business key counts once by its last line; week and type come from the
-- first line of the date and of the part.
WITH clean AS ({clean_sales}),
last_lines AS (
  SELECT *, row_number() OVER (PARTITION BY chave_negocio ORDER BY src_file DESC, line_no DESC) AS rn
  FROM clean WHERE chave_negocio IS NOT NULL
),
dd AS ({batch_dim_date}),
dp AS ({batch_dim_product})
SELECT dd.Ano, dd.Semana_Fiscal, dp.Type, k.SalesType,
       CAST(sum(k.QTY) AS BIGINT) AS units, count(*) AS n_lines
FROM last_lines k
LEFT JOIN dd ON k.SalesDate = dd.SalesDate
LEFT JOIN dp ON k.PN = dp.PN
WHERE k.rn = 1
GROUP BY ALL
