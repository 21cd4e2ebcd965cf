-- The batch fact backup as written: the batch fact without line identifiers, in DuckDB SQL.
SELECT chave_negocio, data_key, tipo_venda_key, produto_key, id_revenda, id_cf_raiz, id_skus,
       id_dist, QTY, Invoice_Number, Projeto
FROM ({batch_fact})
