-- Batch product dimension in DuckDB SQL: first description per part, keyed by first appearance.
WITH clean AS ({clean_sales}),
firsts AS (
  SELECT PN, Type, LFD_Flag, src_file, line_no,
         row_number() OVER (PARTITION BY PN ORDER BY src_file, line_no) AS rn
  FROM clean
)
SELECT PN, Type, LFD_Flag, CAST(row_number() OVER (ORDER BY src_file, line_no) AS INTEGER) AS produto_key
FROM firsts WHERE rn = 1
