-- Sale dates tagged with more than one fiscal week, in DuckDB SQL.
WITH clean AS ({clean_sales}),
firsts AS (
  SELECT SalesDate, Week, row_number() OVER (PARTITION BY SalesDate ORDER BY src_file, line_no) AS rn
  FROM clean
),
groups AS (
  SELECT SalesDate, list_sort(list_distinct(list(Week) FILTER (WHERE Week IS NOT NULL))) AS weeks,
         count(*) AS lines
  FROM clean GROUP BY SalesDate
)
SELECT g.SalesDate, g.weeks, f.Week AS chosen_week, g.lines
FROM groups g JOIN firsts f ON f.SalesDate = g.SalesDate AND f.rn = 1
WHERE len(g.weeks) > 1
