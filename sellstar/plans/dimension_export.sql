-- Rows written per backup sheet (one per batch dimension), in DuckDB SQL.
SELECT 'Ddata' AS sheet, count(*) AS rows FROM ({batch_dim_date})
UNION ALL SELECT 'Dtipovenda', count(*) FROM ({batch_dim_sale_type})
UNION ALL SELECT 'Dproduto', count(*) FROM ({batch_dim_product})
UNION ALL SELECT 'Drevenda', count(*) FROM ({batch_dim_reseller})
UNION ALL SELECT 'Ddistribuidor', count(*) FROM ({batch_dim_distributor})
