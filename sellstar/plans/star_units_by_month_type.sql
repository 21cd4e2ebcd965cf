-- Units and fact rows by year, month, product type and sale type of the stored star, in DuckDB SQL.
SELECT d.Ano, d.Mes, p.Type, t.SalesType, CAST(sum(f.QTY) AS BIGINT) AS units, count(*) AS facts
FROM star_fact f
LEFT JOIN star_date d ON f.data_key = d.data_key
LEFT JOIN star_product p ON f.produto_key = p.produto_key
LEFT JOIN star_sale_type t ON f.tipo_venda_key = t.tipo_venda_key
GROUP BY ALL
