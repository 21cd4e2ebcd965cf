-- Stored facts sharing distributor, invoice, part and date but not quantity, in DuckDB SQL.
WITH k AS (
  SELECT regexp_extract(chave_negocio, '^(.*)_[^_]*$', 1) AS line_key, QTY, fato_id FROM star_fact
)
SELECT line_key, count(*) AS facts, list_sort(list_distinct(list(QTY))) AS quantities,
       min(fato_id) AS first_fato_id, max(fato_id) AS last_fato_id,
       CAST(sum(QTY) AS BIGINT) AS net_units
FROM k GROUP BY line_key HAVING count(DISTINCT QTY) >= 2
