-- The stored sale-type dimension extended with new sale types, in DuckDB SQL.
WITH acc AS ({accepted_lines}),
firsts AS (
  SELECT SalesType, src_file, line_no,
         row_number() OVER (PARTITION BY SalesType ORDER BY src_file, line_no) AS rn
  FROM acc
),
new AS (
  SELECT f.* FROM firsts f WHERE rn = 1
    AND NOT EXISTS (SELECT 1 FROM star_sale_type s WHERE s.SalesType = f.SalesType)
)
SELECT tipo_venda_key, SalesType, Descricao FROM star_sale_type
UNION ALL
SELECT (SELECT coalesce(max(tipo_venda_key), 0) FROM star_sale_type)
         + row_number() OVER (ORDER BY src_file, line_no), SalesType, CAST(NULL AS VARCHAR)
FROM new
