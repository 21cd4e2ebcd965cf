-- Resellers absent from the stored dimension, by the week of their earliest sale, in DuckDB SQL.
WITH clean AS ({clean_sales}),
dd AS ({batch_dim_date}),
per AS (
  SELECT cnpj_revenda, min(SalesDate) AS first_date, CAST(sum(QTY) AS BIGINT) AS units
  FROM clean WHERE cnpj_revenda IS NOT NULL GROUP BY cnpj_revenda
)
SELECT dd.Ano, dd.Semana_Fiscal, count(*) AS new_resellers, CAST(sum(p.units) AS BIGINT) AS units
FROM per p LEFT JOIN dd ON dd.SalesDate = p.first_date
WHERE p.cnpj_revenda NOT IN (SELECT cnpj_revenda FROM star_reseller WHERE cnpj_revenda IS NOT NULL)
GROUP BY ALL
