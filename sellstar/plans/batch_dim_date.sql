-- Batch date dimension in DuckDB SQL: first week per date, keyed by first appearance.
WITH clean AS ({clean_sales}),
firsts AS (
  SELECT SalesDate, Week, src_file, line_no,
         row_number() OVER (PARTITION BY SalesDate ORDER BY src_file, line_no) AS rn
  FROM clean
)
SELECT SalesDate, Week AS Semana_Fiscal, CAST(day(SalesDate) AS INTEGER) AS Dia,
       CAST(month(SalesDate) AS INTEGER) AS Mes, CAST(year(SalesDate) AS INTEGER) AS Ano,
       CAST(row_number() OVER (ORDER BY src_file, line_no) AS INTEGER) AS data_key
FROM firsts WHERE rn = 1
