-- Stored facts the upsert would change and which columns, in DuckDB SQL.
WITH m AS ({fact_upsert}),
pairs AS (
  SELECT s.fato_id, s.chave_negocio, s.Projeto AS old_projeto, m.Projeto AS new_projeto,
    list_sort(list_filter([
      CASE WHEN s.data_key IS DISTINCT FROM m.data_key THEN 'data_key' END,
      CASE WHEN s.tipo_venda_key IS DISTINCT FROM m.tipo_venda_key THEN 'tipo_venda_key' END,
      CASE WHEN s.produto_key IS DISTINCT FROM m.produto_key THEN 'produto_key' END,
      CASE WHEN s.id_revenda IS DISTINCT FROM m.id_revenda THEN 'id_revenda' END,
      CASE WHEN s.id_cf_raiz IS DISTINCT FROM m.id_cf_raiz THEN 'id_cf_raiz' END,
      CASE WHEN s.id_skus IS DISTINCT FROM m.id_skus THEN 'id_skus' END,
      CASE WHEN s.id_dist IS DISTINCT FROM m.id_dist THEN 'id_dist' END,
      CASE WHEN s.QTY IS DISTINCT FROM m.QTY THEN 'QTY' END,
      CASE WHEN s.Invoice_Number IS DISTINCT FROM m.Invoice_Number THEN 'Invoice_Number' END,
      CASE WHEN s.Projeto IS DISTINCT FROM m.Projeto THEN 'Projeto' END], lambda x: x IS NOT NULL)) AS changed
  FROM star_fact s JOIN m ON s.fato_id = m.fato_id
  WHERE s.chave_negocio IN (SELECT chave_negocio FROM ({accepted_lines}) WHERE chave_negocio IS NOT NULL)
)
SELECT fato_id, chave_negocio, changed, old_projeto, new_projeto FROM pairs WHERE len(changed) > 0
