-- Batch reseller dimension in DuckDB SQL: first line per reseller code, taken whole.
WITH clean AS ({clean_sales}),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY cnpj_revenda ORDER BY src_file, line_no) AS rn
  FROM clean
)
SELECT cnpj_revenda, Distributor AS distributor_name, Tier1_PartnerCode AS tier1_partner_code,
       Tier2_PartnerName AS tier2_partner_name, Tier2_PartnerState AS estado,
       Tier2_PartnerCity AS cidade, 'Venda/Revenda Raiz' AS Natureza,
       CAST(row_number() OVER (ORDER BY src_file, line_no) AS INTEGER) AS drevenda_key
FROM firsts WHERE rn = 1
