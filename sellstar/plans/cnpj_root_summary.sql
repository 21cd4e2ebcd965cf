-- Resellers with a 14-digit company id grouped by company root, in DuckDB SQL.
WITH clean AS ({clean_sales})
SELECT substr(cnpj_revenda, 1, 8) AS root, count(DISTINCT cnpj_revenda) AS branches,
       count(*) AS lines, CAST(sum(QTY) AS BIGINT) AS units
FROM clean WHERE regexp_full_match(cnpj_revenda, '[0-9]{14}') GROUP BY ALL
