-- Stored values longer than their width or outside the 32-bit range, in DuckDB SQL.
SELECT 'star_date' AS table_name, 'Semana_Fiscal' AS column_name, CAST(data_key AS VARCHAR) AS row_key, CAST(Semana_Fiscal AS VARCHAR) AS value, 'too_long' AS reason FROM star_date WHERE length(Semana_Fiscal) > 10
UNION ALL
SELECT 'star_date', 'Dia', CAST(data_key AS VARCHAR), CAST(Dia AS VARCHAR), 'out_of_range' FROM star_date WHERE Dia NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT 'star_date', 'Mes', CAST(data_key AS VARCHAR), CAST(Mes AS VARCHAR), 'out_of_range' FROM star_date WHERE Mes NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT 'star_date', 'Ano', CAST(data_key AS VARCHAR), CAST(Ano AS VARCHAR), 'out_of_range' FROM star_date WHERE Ano NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT 'star_sale_type' AS table_name, 'SalesType' AS column_name, CAST(tipo_venda_key AS VARCHAR) AS row_key, CAST(SalesType AS VARCHAR) AS value, 'too_long' AS reason FROM star_sale_type WHERE length(SalesType) > 50
UNION ALL
SELECT 'star_sale_type' AS table_name, 'Descricao' AS column_name, CAST(tipo_venda_key AS VARCHAR) AS row_key, CAST(Descricao AS VARCHAR) AS value, 'too_long' AS reason FROM star_sale_type WHERE length(Descricao) > 100
UNION ALL
SELECT 'star_product' AS table_name, 'PN' AS column_name, CAST(produto_key AS VARCHAR) AS row_key, CAST(PN AS VARCHAR) AS value, 'too_long' AS reason FROM star_product WHERE length(PN) > 100
UNION ALL
SELECT 'star_product' AS table_name, 'Type' AS column_name, CAST(produto_key AS VARCHAR) AS row_key, CAST(Type AS VARCHAR) AS value, 'too_long' AS reason FROM star_product WHERE length(Type) > 50
UNION ALL
SELECT 'star_product' AS table_name, 'LFD_Flag' AS column_name, CAST(produto_key AS VARCHAR) AS row_key, CAST(LFD_Flag AS VARCHAR) AS value, 'too_long' AS reason FROM star_product WHERE length(LFD_Flag) > 10
UNION ALL
SELECT 'star_reseller' AS table_name, 'cnpj_revenda' AS column_name, CAST(drevenda_key AS VARCHAR) AS row_key, CAST(cnpj_revenda AS VARCHAR) AS value, 'too_long' AS reason FROM star_reseller WHERE length(cnpj_revenda) > 18
UNION ALL
SELECT 'star_reseller' AS table_name, 'distributor_name' AS column_name, CAST(drevenda_key AS VARCHAR) AS row_key, CAST(distributor_name AS VARCHAR) AS value, 'too_long' AS reason FROM star_reseller WHERE length(distributor_name) > 100
UNION ALL
SELECT 'star_reseller' AS table_name, 'tier1_partner_code' AS column_name, CAST(drevenda_key AS VARCHAR) AS row_key, CAST(tier1_partner_code AS VARCHAR) AS value, 'too_long' AS reason FROM star_reseller WHERE length(tier1_partner_code) > 18
UNION ALL
SELECT 'star_reseller' AS table_name, 'tier2_partner_name' AS column_name, CAST(drevenda_key AS VARCHAR) AS row_key, CAST(tier2_partner_name AS VARCHAR) AS value, 'too_long' AS reason FROM star_reseller WHERE length(tier2_partner_name) > 100
UNION ALL
SELECT 'star_reseller' AS table_name, 'estado' AS column_name, CAST(drevenda_key AS VARCHAR) AS row_key, CAST(estado AS VARCHAR) AS value, 'too_long' AS reason FROM star_reseller WHERE length(estado) > 5
UNION ALL
SELECT 'star_reseller' AS table_name, 'cidade' AS column_name, CAST(drevenda_key AS VARCHAR) AS row_key, CAST(cidade AS VARCHAR) AS value, 'too_long' AS reason FROM star_reseller WHERE length(cidade) > 100
UNION ALL
SELECT 'star_reseller' AS table_name, 'Natureza' AS column_name, CAST(drevenda_key AS VARCHAR) AS row_key, CAST(Natureza AS VARCHAR) AS value, 'too_long' AS reason FROM star_reseller WHERE length(Natureza) > 50
UNION ALL
SELECT 'star_distributor' AS table_name, 'nome_distribuidor' AS column_name, CAST(ddist_key AS VARCHAR) AS row_key, CAST(nome_distribuidor AS VARCHAR) AS value, 'too_long' AS reason FROM star_distributor WHERE length(nome_distribuidor) > 100
UNION ALL
SELECT 'star_distributor' AS table_name, 'cnpj_distribuidor' AS column_name, CAST(ddist_key AS VARCHAR) AS row_key, CAST(cnpj_distribuidor AS VARCHAR) AS value, 'too_long' AS reason FROM star_distributor WHERE length(cnpj_distribuidor) > 18
UNION ALL
SELECT 'star_fact' AS table_name, 'chave_negocio' AS column_name, CAST(fato_id AS VARCHAR) AS row_key, CAST(chave_negocio AS VARCHAR) AS value, 'too_long' AS reason FROM star_fact WHERE length(chave_negocio) > 255
UNION ALL
SELECT 'star_fact' AS table_name, 'Invoice_Number' AS column_name, CAST(fato_id AS VARCHAR) AS row_key, CAST(Invoice_Number AS VARCHAR) AS value, 'too_long' AS reason FROM star_fact WHERE length(Invoice_Number) > 50
UNION ALL
SELECT 'star_fact' AS table_name, 'Projeto' AS column_name, CAST(fato_id AS VARCHAR) AS row_key, CAST(Projeto AS VARCHAR) AS value, 'too_long' AS reason FROM star_fact WHERE length(Projeto) > 50
UNION ALL
SELECT 'star_fact', 'id_revenda', CAST(fato_id AS VARCHAR), CAST(id_revenda AS VARCHAR), 'out_of_range' FROM star_fact WHERE id_revenda NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT 'star_fact', 'id_cf_raiz', CAST(fato_id AS VARCHAR), CAST(id_cf_raiz AS VARCHAR), 'out_of_range' FROM star_fact WHERE id_cf_raiz NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT 'star_fact', 'id_skus', CAST(fato_id AS VARCHAR), CAST(id_skus AS VARCHAR), 'out_of_range' FROM star_fact WHERE id_skus NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT 'star_fact', 'id_dist', CAST(fato_id AS VARCHAR), CAST(id_dist AS VARCHAR), 'out_of_range' FROM star_fact WHERE id_dist NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT 'star_fact', 'QTY', CAST(fato_id AS VARCHAR), CAST(QTY AS VARCHAR), 'out_of_range' FROM star_fact WHERE QTY NOT BETWEEN -2147483648 AND 2147483647
