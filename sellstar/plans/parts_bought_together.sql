-- Pairs of parts on the same invoice, with the invoices of both and of each, in DuckDB SQL.
WITH clean AS ({clean_sales}),
bought AS (SELECT DISTINCT Distributor, Invoice_Number, PN FROM clean
           WHERE QTY > 0 AND Distributor IS NOT NULL AND Invoice_Number IS NOT NULL AND PN IS NOT NULL),
totals AS (SELECT PN, count(*) AS n FROM bought GROUP BY PN)
SELECT a.PN AS part_a, b.PN AS part_b, count(*) AS invoices, any_value(ta.n) AS invoices_a,
       any_value(tb.n) AS invoices_b
FROM bought a JOIN bought b USING (Distributor, Invoice_Number)
JOIN totals ta ON ta.PN = a.PN JOIN totals tb ON tb.PN = b.PN
WHERE a.PN < b.PN GROUP BY a.PN, b.PN
