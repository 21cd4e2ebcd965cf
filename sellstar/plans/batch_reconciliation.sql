-- Control totals of one batch as measure, value rows, in DuckDB SQL.
WITH feed AS ({feed_ingest}),
clean AS ({clean_sales}),
rejects AS ({load_rejects}),
acc AS ({accepted_lines}),
last_lines AS (
  SELECT chave_negocio, QTY,
         row_number() OVER (PARTITION BY chave_negocio ORDER BY src_file DESC, line_no DESC) AS rn
  FROM acc
)
SELECT 'feed_lines' AS measure, CAST(count(*) AS BIGINT) AS value FROM feed
UNION ALL SELECT 'clean_lines', count(*) FROM clean
UNION ALL SELECT 'clean_units', CAST(coalesce(sum(QTY), 0) AS BIGINT) FROM clean
UNION ALL SELECT 'null_key_lines', count(*) FROM clean WHERE chave_negocio IS NULL
UNION ALL SELECT 'rejected_lines', count(*) FROM rejects
UNION ALL SELECT 'distinct_keys', count(DISTINCT chave_negocio) FROM acc
UNION ALL SELECT 'kept_units', CAST(coalesce(sum(QTY), 0) AS BIGINT) FROM last_lines WHERE rn = 1
UNION ALL SELECT 'existing_keys', count(DISTINCT chave_negocio) FROM acc
  WHERE chave_negocio IN (SELECT chave_negocio FROM star_fact)
UNION ALL SELECT 'dim_date_rows', count(*) FROM ({batch_dim_date})
UNION ALL SELECT 'dim_product_rows', count(*) FROM ({batch_dim_product})
UNION ALL SELECT 'dim_reseller_rows', count(*) FROM ({batch_dim_reseller})
UNION ALL SELECT 'dim_distributor_rows', count(*) FROM ({batch_dim_distributor})
