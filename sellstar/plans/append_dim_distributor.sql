-- The stored distributor dimension extended with new distributor names that fit, in DuckDB SQL.
WITH acc AS ({accepted_lines}),
firsts AS (
  SELECT Distributor, Tier1_PartnerCode, src_file, line_no,
         row_number() OVER (PARTITION BY Distributor ORDER BY src_file, line_no) AS rn
  FROM acc
),
new AS (
  SELECT f.* FROM firsts f
  WHERE rn = 1 AND Distributor IS NOT NULL AND length(Distributor) <= 100
    AND coalesce(length(Tier1_PartnerCode), 0) <= 18
    AND NOT EXISTS (SELECT 1 FROM star_distributor s WHERE s.nome_distribuidor = f.Distributor)
)
SELECT ddist_key, nome_distribuidor, cnpj_distribuidor FROM star_distributor
UNION ALL
SELECT (SELECT coalesce(max(ddist_key), 0) FROM star_distributor)
         + row_number() OVER (ORDER BY src_file, line_no), Distributor, Tier1_PartnerCode
FROM new
