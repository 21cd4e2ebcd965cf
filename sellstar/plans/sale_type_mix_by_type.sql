-- Sell-out and sell-through units per product type and year, in DuckDB SQL.
WITH m AS (
  SELECT p.Type, d.Ano,
         CAST(coalesce(sum(f.QTY) FILTER (WHERE t.SalesType = 'Sellout'), 0) AS BIGINT) AS sellout_units,
         CAST(coalesce(sum(f.QTY) FILTER (WHERE t.SalesType = 'Seltru'), 0) AS BIGINT) AS seltru_units
  FROM star_fact f JOIN star_date d ON f.data_key = d.data_key
  JOIN star_product p ON f.produto_key = p.produto_key
  JOIN star_sale_type t ON f.tipo_venda_key = t.tipo_venda_key
  GROUP BY ALL
)
SELECT Type, Ano, sellout_units, seltru_units,
       CASE WHEN sellout_units + seltru_units <> 0
            THEN seltru_units / (sellout_units + seltru_units) END AS seltru_share
FROM m
