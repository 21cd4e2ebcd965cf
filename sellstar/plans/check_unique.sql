-- Stored key values held by two or more rows, in DuckDB SQL.
SELECT 'star_date' AS table_name, 'data_key' AS column_name, CAST(data_key AS VARCHAR) AS value, count(*) AS occurrences FROM star_date WHERE data_key IS NOT NULL GROUP BY data_key HAVING count(*) > 1
UNION ALL
SELECT 'star_date' AS table_name, 'SalesDate' AS column_name, strftime(SalesDate, '%Y-%m-%d') AS value, count(*) AS occurrences FROM star_date WHERE SalesDate IS NOT NULL GROUP BY SalesDate HAVING count(*) > 1
UNION ALL
SELECT 'star_sale_type' AS table_name, 'tipo_venda_key' AS column_name, CAST(tipo_venda_key AS VARCHAR) AS value, count(*) AS occurrences FROM star_sale_type WHERE tipo_venda_key IS NOT NULL GROUP BY tipo_venda_key HAVING count(*) > 1
UNION ALL
SELECT 'star_sale_type' AS table_name, 'SalesType' AS column_name, CAST(SalesType AS VARCHAR) AS value, count(*) AS occurrences FROM star_sale_type WHERE SalesType IS NOT NULL GROUP BY SalesType HAVING count(*) > 1
UNION ALL
SELECT 'star_product' AS table_name, 'produto_key' AS column_name, CAST(produto_key AS VARCHAR) AS value, count(*) AS occurrences FROM star_product WHERE produto_key IS NOT NULL GROUP BY produto_key HAVING count(*) > 1
UNION ALL
SELECT 'star_product' AS table_name, 'PN' AS column_name, CAST(PN AS VARCHAR) AS value, count(*) AS occurrences FROM star_product WHERE PN IS NOT NULL GROUP BY PN HAVING count(*) > 1
UNION ALL
SELECT 'star_reseller' AS table_name, 'drevenda_key' AS column_name, CAST(drevenda_key AS VARCHAR) AS value, count(*) AS occurrences FROM star_reseller WHERE drevenda_key IS NOT NULL GROUP BY drevenda_key HAVING count(*) > 1
UNION ALL
SELECT 'star_reseller' AS table_name, 'cnpj_revenda' AS column_name, CAST(cnpj_revenda AS VARCHAR) AS value, count(*) AS occurrences FROM star_reseller WHERE cnpj_revenda IS NOT NULL GROUP BY cnpj_revenda HAVING count(*) > 1
UNION ALL
SELECT 'star_distributor' AS table_name, 'ddist_key' AS column_name, CAST(ddist_key AS VARCHAR) AS value, count(*) AS occurrences FROM star_distributor WHERE ddist_key IS NOT NULL GROUP BY ddist_key HAVING count(*) > 1
UNION ALL
SELECT 'star_distributor' AS table_name, 'nome_distribuidor' AS column_name, CAST(nome_distribuidor AS VARCHAR) AS value, count(*) AS occurrences FROM star_distributor WHERE nome_distribuidor IS NOT NULL GROUP BY nome_distribuidor HAVING count(*) > 1
UNION ALL
SELECT 'star_fact' AS table_name, 'fato_id' AS column_name, CAST(fato_id AS VARCHAR) AS value, count(*) AS occurrences FROM star_fact WHERE fato_id IS NOT NULL GROUP BY fato_id HAVING count(*) > 1
UNION ALL
SELECT 'star_fact' AS table_name, 'chave_negocio' AS column_name, CAST(chave_negocio AS VARCHAR) AS value, count(*) AS occurrences FROM star_fact WHERE chave_negocio IS NOT NULL GROUP BY chave_negocio HAVING count(*) > 1
