-- The batch's facts with natural values in place of keys, in DuckDB SQL.
WITH clean AS ({clean_sales}),
dd AS ({batch_dim_date}),
dp AS ({batch_dim_product})
SELECT c.chave_negocio, c.SalesDate, dd.Semana_Fiscal, c.SalesType, c.PN, dp.Type, dp.LFD_Flag,
       c.QTY, c.Invoice_Number, c.Projeto
FROM clean c
LEFT JOIN dd ON c.SalesDate = dd.SalesDate
LEFT JOIN dp ON c.PN IS NOT DISTINCT FROM dp.PN
