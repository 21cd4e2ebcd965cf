-- Stored rows whose required columns are NULL, in DuckDB SQL.
SELECT 'star_date' AS table_name, 'data_key' AS column_name, CAST(data_key AS VARCHAR) AS row_key FROM star_date WHERE data_key IS NULL
UNION ALL
SELECT 'star_date' AS table_name, 'SalesDate' AS column_name, CAST(data_key AS VARCHAR) AS row_key FROM star_date WHERE SalesDate IS NULL
UNION ALL
SELECT 'star_sale_type' AS table_name, 'tipo_venda_key' AS column_name, CAST(tipo_venda_key AS VARCHAR) AS row_key FROM star_sale_type WHERE tipo_venda_key IS NULL
UNION ALL
SELECT 'star_sale_type' AS table_name, 'SalesType' AS column_name, CAST(tipo_venda_key AS VARCHAR) AS row_key FROM star_sale_type WHERE SalesType IS NULL
UNION ALL
SELECT 'star_product' AS table_name, 'produto_key' AS column_name, CAST(produto_key AS VARCHAR) AS row_key FROM star_product WHERE produto_key IS NULL
UNION ALL
SELECT 'star_product' AS table_name, 'PN' AS column_name, CAST(produto_key AS VARCHAR) AS row_key FROM star_product WHERE PN IS NULL
UNION ALL
SELECT 'star_reseller' AS table_name, 'drevenda_key' AS column_name, CAST(drevenda_key AS VARCHAR) AS row_key FROM star_reseller WHERE drevenda_key IS NULL
UNION ALL
SELECT 'star_reseller' AS table_name, 'cnpj_revenda' AS column_name, CAST(drevenda_key AS VARCHAR) AS row_key FROM star_reseller WHERE cnpj_revenda IS NULL
UNION ALL
SELECT 'star_distributor' AS table_name, 'ddist_key' AS column_name, CAST(ddist_key AS VARCHAR) AS row_key FROM star_distributor WHERE ddist_key IS NULL
UNION ALL
SELECT 'star_distributor' AS table_name, 'nome_distribuidor' AS column_name, CAST(ddist_key AS VARCHAR) AS row_key FROM star_distributor WHERE nome_distribuidor IS NULL
UNION ALL
SELECT 'star_fact' AS table_name, 'fato_id' AS column_name, CAST(fato_id AS VARCHAR) AS row_key FROM star_fact WHERE fato_id IS NULL
UNION ALL
SELECT 'star_fact' AS table_name, 'chave_negocio' AS column_name, CAST(fato_id AS VARCHAR) AS row_key FROM star_fact WHERE chave_negocio IS NULL
UNION ALL
SELECT 'star_fact' AS table_name, 'data_key' AS column_name, CAST(fato_id AS VARCHAR) AS row_key FROM star_fact WHERE data_key IS NULL
UNION ALL
SELECT 'star_fact' AS table_name, 'tipo_venda_key' AS column_name, CAST(fato_id AS VARCHAR) AS row_key FROM star_fact WHERE tipo_venda_key IS NULL
UNION ALL
SELECT 'star_fact' AS table_name, 'produto_key' AS column_name, CAST(fato_id AS VARCHAR) AS row_key FROM star_fact WHERE produto_key IS NULL
UNION ALL
SELECT 'star_fact' AS table_name, 'QTY' AS column_name, CAST(fato_id AS VARCHAR) AS row_key FROM star_fact WHERE QTY IS NULL
