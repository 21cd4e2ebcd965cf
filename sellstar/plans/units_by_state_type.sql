-- Units, lines and distinct resellers per reseller state and product type, in DuckDB SQL.
WITH clean AS ({clean_sales})
SELECT Tier2_PartnerState, Type, CAST(sum(QTY) AS BIGINT) AS units, count(*) AS lines,
       count(DISTINCT cnpj_revenda) AS resellers
FROM clean GROUP BY ALL
