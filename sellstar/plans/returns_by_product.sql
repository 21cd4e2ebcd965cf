-- Returned and sold units per part number with the return rate, in DuckDB SQL.
WITH per AS (
  SELECT p.PN, p.Type, count(*) FILTER (WHERE f.QTY < 0) AS return_lines,
         CAST(-coalesce(sum(f.QTY) FILTER (WHERE f.QTY < 0), 0) AS BIGINT) AS returned_units,
         CAST(coalesce(sum(f.QTY) FILTER (WHERE f.QTY > 0), 0) AS BIGINT) AS sold_units
  FROM star_fact f LEFT JOIN star_product p ON f.produto_key = p.produto_key
  GROUP BY ALL
)
SELECT PN, Type, return_lines, returned_units, sold_units,
       CASE WHEN sold_units <> 0 THEN returned_units / sold_units END AS return_rate
FROM per WHERE return_lines > 0
