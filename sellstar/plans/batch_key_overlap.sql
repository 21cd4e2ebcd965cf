-- Per distributor, batch keys already stored and keys that are new, in DuckDB SQL.
WITH clean AS ({clean_sales}),
keys AS (
  SELECT Distributor, chave_negocio, count(*) AS n FROM clean
  WHERE chave_negocio IS NOT NULL GROUP BY ALL
)
SELECT Distributor,
       count(*) FILTER (WHERE chave_negocio IN (SELECT chave_negocio FROM star_fact)) AS existing,
       count(*) FILTER (WHERE chave_negocio NOT IN (SELECT chave_negocio FROM star_fact WHERE chave_negocio IS NOT NULL)) AS new,
       CAST(sum(n) AS BIGINT) AS lines
FROM keys GROUP BY Distributor
