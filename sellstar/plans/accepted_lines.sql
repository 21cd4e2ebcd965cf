-- Clean lines the load accepts, in DuckDB SQL.
WITH clean AS ({clean_sales}),
rejects AS ({load_rejects})
SELECT c.* FROM clean c
ANTI JOIN rejects r ON c.src_file = r.src_file AND c.line_no = r.line_no
