-- Batch sell-out fact in DuckDB SQL: one row per clean line with batch dimension keys.
WITH clean AS ({clean_sales}),
dd AS ({batch_dim_date}),
dt AS ({batch_dim_sale_type}),
dp AS ({batch_dim_product})
SELECT c.src_file, c.line_no, c.chave_negocio, dd.data_key, dt.tipo_venda_key, dp.produto_key,
       0 AS id_revenda, 0 AS id_cf_raiz, 0 AS id_skus, 0 AS id_dist,
       c.QTY, c.Invoice_Number, c.Projeto
FROM clean c
LEFT JOIN dd ON c.SalesDate = dd.SalesDate
LEFT JOIN dt ON c.SalesType = dt.SalesType
LEFT JOIN dp ON c.PN IS NOT DISTINCT FROM dp.PN
