-- Stored products whose first description in this batch differs, in DuckDB SQL.
WITH dp AS ({batch_dim_product})
SELECT s.PN, s.Type AS stored_type, b.Type AS batch_type, s.LFD_Flag AS stored_lfd_flag,
       b.LFD_Flag AS batch_lfd_flag
FROM star_product s JOIN dp b ON s.PN = b.PN
WHERE s.Type IS DISTINCT FROM b.Type OR s.LFD_Flag IS DISTINCT FROM b.LFD_Flag
