-- The five resellers with the most units per distributor, in DuckDB SQL.
WITH clean AS ({clean_sales}),
per AS (
  SELECT Distributor, cnpj_revenda, CAST(sum(QTY) AS BIGINT) AS units, count(*) AS lines
  FROM clean WHERE Distributor IS NOT NULL AND cnpj_revenda IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Distributor ORDER BY units DESC, cnpj_revenda) AS INTEGER) AS rank
  FROM per
)
SELECT Distributor, rank, cnpj_revenda, units, lines FROM ranked WHERE rank <= 5
