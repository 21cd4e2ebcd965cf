-- The stored date dimension extended with dates first seen in accepted lines, in DuckDB SQL.
WITH acc AS ({accepted_lines}),
firsts AS (
  SELECT SalesDate, Week, src_file, line_no,
         row_number() OVER (PARTITION BY SalesDate ORDER BY src_file, line_no) AS rn
  FROM acc
),
new AS (
  SELECT f.* FROM firsts f WHERE rn = 1
    AND NOT EXISTS (SELECT 1 FROM star_date s WHERE s.SalesDate = f.SalesDate)
)
SELECT data_key, SalesDate, Dia, Mes, Ano, Semana_Fiscal FROM star_date
UNION ALL
SELECT (SELECT coalesce(max(data_key), 0) FROM star_date)
         + row_number() OVER (ORDER BY src_file, line_no) AS data_key,
       SalesDate, CAST(day(SalesDate) AS INTEGER), CAST(month(SalesDate) AS INTEGER),
       CAST(year(SalesDate) AS INTEGER), Week
FROM new
