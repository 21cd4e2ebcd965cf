-- The stored fact merged with the batch by business key, in DuckDB SQL.
WITH b AS ({batch_fact_rows}),
merged_old AS (
  SELECT s.fato_id, s.chave_negocio,
    CASE WHEN b.chave_negocio IS NULL THEN s.data_key ELSE b.data_key END AS data_key,
    CASE WHEN b.chave_negocio IS NULL THEN s.tipo_venda_key ELSE b.tipo_venda_key END AS tipo_venda_key,
    CASE WHEN b.chave_negocio IS NULL THEN s.produto_key ELSE b.produto_key END AS produto_key,
    CASE WHEN b.chave_negocio IS NULL THEN s.id_revenda ELSE b.id_revenda END AS id_revenda,
    CASE WHEN b.chave_negocio IS NULL THEN s.id_cf_raiz ELSE b.id_cf_raiz END AS id_cf_raiz,
    CASE WHEN b.chave_negocio IS NULL THEN s.id_skus ELSE b.id_skus END AS id_skus,
    CASE WHEN b.chave_negocio IS NULL THEN s.id_dist ELSE b.id_dist END AS id_dist,
    CASE WHEN b.chave_negocio IS NULL THEN s.QTY ELSE b.QTY END AS QTY,
    CASE WHEN b.chave_negocio IS NULL THEN s.Invoice_Number ELSE b.Invoice_Number END AS Invoice_Number,
    CASE WHEN b.chave_negocio IS NULL THEN s.Projeto ELSE b.Projeto END AS Projeto
  FROM star_fact s LEFT JOIN b ON s.chave_negocio = b.chave_negocio
),
new AS (
  SELECT * FROM b WHERE NOT EXISTS (
    SELECT 1 FROM star_fact s WHERE s.chave_negocio = b.chave_negocio)
)
SELECT * FROM merged_old
UNION ALL
SELECT (SELECT coalesce(max(fato_id), 0) FROM star_fact)
         + row_number() OVER (ORDER BY first_file, first_line) AS fato_id,
       chave_negocio, data_key, tipo_venda_key, produto_key, id_revenda, id_cf_raiz,
       id_skus, id_dist, QTY, Invoice_Number, Projeto
FROM new
