-- Stored facts whose date, sale-type or product key matches no member, in DuckDB SQL.
SELECT fato_id, 'data_key' AS column_name, data_key AS missing_value FROM star_fact f
WHERE data_key IS NULL OR NOT EXISTS (SELECT 1 FROM star_date d WHERE d.data_key = f.data_key)
UNION ALL
SELECT fato_id, 'tipo_venda_key', tipo_venda_key FROM star_fact f
WHERE tipo_venda_key IS NULL OR NOT EXISTS (SELECT 1 FROM star_sale_type t WHERE t.tipo_venda_key = f.tipo_venda_key)
UNION ALL
SELECT fato_id, 'produto_key', produto_key FROM star_fact f
WHERE produto_key IS NULL OR NOT EXISTS (SELECT 1 FROM star_product p WHERE p.produto_key = f.produto_key)
