-- Clean lines the load refuses, with the first reason, in DuckDB SQL.
WITH clean AS ({clean_sales})
SELECT src_file, line_no, chave_negocio,
  CASE WHEN chave_negocio IS NULL THEN 'null_key'
       WHEN length(chave_negocio) > 255 OR length(PN) > 100 OR length(Invoice_Number) > 50
         OR length(Projeto) > 50 OR length(SalesType) > 50 OR length(Type) > 50
         OR length(LFD_Flag) > 10 OR length(Week) > 10 THEN 'too_long'
       WHEN QTY NOT BETWEEN -2147483648 AND 2147483647 THEN 'qty_range'
  END AS reason
FROM clean
WHERE chave_negocio IS NULL
   OR length(chave_negocio) > 255 OR length(PN) > 100 OR length(Invoice_Number) > 50
   OR length(Projeto) > 50 OR length(SalesType) > 50 OR length(Type) > 50
   OR length(LFD_Flag) > 10 OR length(Week) > 10
   OR QTY NOT BETWEEN -2147483648 AND 2147483647
