-- Batch distributor dimension in DuckDB SQL: first tier-1 code per distributor name.
WITH clean AS ({clean_sales}),
firsts AS (
  SELECT Distributor, Tier1_PartnerCode, src_file, line_no,
         row_number() OVER (PARTITION BY Distributor ORDER BY src_file, line_no) AS rn
  FROM clean
)
SELECT Distributor AS nome_distribuidor, Tier1_PartnerCode AS cnpj_distribuidor,
       CAST(row_number() OVER (ORDER BY src_file, line_no) AS INTEGER) AS ddist_key
FROM firsts WHERE rn = 1
