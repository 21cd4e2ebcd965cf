-- Distributor names paired with more than one cleaned tier-1 code, in DuckDB SQL.
WITH clean AS ({clean_sales}),
firsts AS (
  SELECT Distributor, Tier1_PartnerCode,
         row_number() OVER (PARTITION BY Distributor ORDER BY src_file, line_no) AS rn
  FROM clean
),
groups AS (
  SELECT Distributor,
         list_sort(list_distinct(list(Tier1_PartnerCode) FILTER (WHERE Tier1_PartnerCode IS NOT NULL))) AS codes,
         count(*) AS lines
  FROM clean GROUP BY Distributor
)
SELECT g.Distributor, g.codes, f.Tier1_PartnerCode AS chosen_code, g.lines
FROM groups g JOIN firsts f ON f.Distributor IS NOT DISTINCT FROM g.Distributor AND f.rn = 1
WHERE len(g.codes) > 1
