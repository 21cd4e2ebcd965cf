-- Feed lines whose quantity or date is missing or unreadable, in DuckDB SQL.
WITH feed AS ({feed_ingest}),
d AS (
  SELECT src_file, line_no, QTY, SalesDate,
    coalesce(
      CASE WHEN regexp_full_match(SalesDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           THEN CAST(try_strptime(SalesDate, '%d/%m/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(SalesDate, '{num}')
            AND try_cast(SalesDate AS DOUBLE) BETWEEN -100000 AND 150000
           THEN DATE '1899-12-30' + CAST(floor(try_cast(SalesDate AS DOUBLE)) AS INTEGER) END) AS parsed
  FROM feed
)
SELECT src_file, line_no, 'qty_null' AS problem, CAST(NULL AS VARCHAR) AS raw_value FROM d WHERE QTY IS NULL
UNION ALL
SELECT src_file, line_no, 'qty', QTY FROM d
WHERE QTY IS NOT NULL AND (NOT regexp_full_match(QTY, '{num}') OR isinf(try_cast(QTY AS DOUBLE)))
UNION ALL
SELECT src_file, line_no, 'date_null', NULL FROM d WHERE SalesDate IS NULL
UNION ALL
SELECT src_file, line_no, 'date', SalesDate FROM d
WHERE SalesDate IS NOT NULL
  AND (parsed IS NULL OR parsed NOT BETWEEN DATE '1677-09-22' AND DATE '2262-04-11')
