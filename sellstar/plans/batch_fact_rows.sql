-- One row per accepted business key (its last line) keyed by the extended stored
-- dimensions, with the key's first line for ordering, in DuckDB SQL.
WITH acc AS ({accepted_lines}),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY chave_negocio ORDER BY src_file DESC, line_no DESC) AS rn_last,
    first_value(src_file) OVER (PARTITION BY chave_negocio ORDER BY src_file, line_no) AS first_file,
    first_value(line_no) OVER (PARTITION BY chave_negocio ORDER BY src_file, line_no) AS first_line
  FROM acc
),
dd AS ({append_dim_date}),
dt AS ({append_dim_sale_type}),
dp AS ({append_dim_product})
SELECT r.chave_negocio, r.first_file, r.first_line,
       (SELECT min(data_key) FROM dd WHERE dd.SalesDate = r.SalesDate) AS data_key,
       (SELECT min(tipo_venda_key) FROM dt WHERE dt.SalesType = r.SalesType) AS tipo_venda_key,
       (SELECT min(produto_key) FROM dp WHERE dp.PN = r.PN) AS produto_key,
       0 AS id_revenda, 0 AS id_cf_raiz, 0 AS id_skus, 0 AS id_dist,
       r.QTY, r.Invoice_Number, r.Projeto
FROM ranked r WHERE rn_last = 1
