-- Stored reseller attributes whose first value in this batch differs, in DuckDB SQL.
WITH dr AS ({batch_dim_reseller}),
j AS (SELECT s.*, b.distributor_name AS b1, b.tier1_partner_code AS b2, b.tier2_partner_name AS b3,
             b.estado AS b4, b.cidade AS b5
      FROM star_reseller s JOIN dr b ON s.cnpj_revenda = b.cnpj_revenda)
SELECT cnpj_revenda, 'distributor_name' AS attribute, distributor_name AS stored_value, b1 AS batch_value FROM j WHERE distributor_name IS DISTINCT FROM b1
UNION ALL SELECT cnpj_revenda, 'tier1_partner_code', tier1_partner_code, b2 FROM j WHERE tier1_partner_code IS DISTINCT FROM b2
UNION ALL SELECT cnpj_revenda, 'tier2_partner_name', tier2_partner_name, b3 FROM j WHERE tier2_partner_name IS DISTINCT FROM b3
UNION ALL SELECT cnpj_revenda, 'estado', estado, b4 FROM j WHERE estado IS DISTINCT FROM b4
UNION ALL SELECT cnpj_revenda, 'cidade', cidade, b5 FROM j WHERE cidade IS DISTINCT FROM b5
