-- The stored product dimension extended with part numbers first seen, in DuckDB SQL.
WITH acc AS ({accepted_lines}),
firsts AS (
  SELECT PN, Type, LFD_Flag, src_file, line_no,
         row_number() OVER (PARTITION BY PN ORDER BY src_file, line_no) AS rn
  FROM acc
),
new AS (
  SELECT f.* FROM firsts f WHERE rn = 1 AND PN IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM star_product s WHERE s.PN = f.PN)
)
SELECT produto_key, PN, Type, LFD_Flag FROM star_product
UNION ALL
SELECT (SELECT coalesce(max(produto_key), 0) FROM star_product)
         + row_number() OVER (ORDER BY src_file, line_no), PN, Type, LFD_Flag
FROM new
