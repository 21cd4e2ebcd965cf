-- The ten part numbers with the most units in each year of the stored star, in DuckDB SQL.
WITH per AS (
  SELECT d.Ano, p.PN, p.Type, CAST(sum(f.QTY) AS BIGINT) AS units
  FROM star_fact f JOIN star_date d ON f.data_key = d.data_key
  JOIN star_product p ON f.produto_key = p.produto_key
  GROUP BY ALL
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY Ano ORDER BY units DESC, PN) AS INTEGER) AS rank FROM per)
SELECT Ano, rank, PN, Type, units FROM ranked WHERE rank <= 10
