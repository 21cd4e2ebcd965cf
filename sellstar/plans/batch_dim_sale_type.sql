-- Batch sale-type dimension in DuckDB SQL, keyed by first appearance.
WITH clean AS ({clean_sales}),
firsts AS (
  SELECT SalesType, src_file, line_no,
         row_number() OVER (PARTITION BY SalesType ORDER BY src_file, line_no) AS rn
  FROM clean
)
SELECT SalesType, CAST(row_number() OVER (ORDER BY src_file, line_no) AS INTEGER) AS tipo_venda_key
FROM firsts WHERE rn = 1
