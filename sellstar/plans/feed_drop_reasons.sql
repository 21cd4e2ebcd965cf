-- Lines and units per feed and first failed cleaning rule, in DuckDB SQL.
WITH feed AS ({feed_ingest}),
typed AS (
  SELECT src_file, SalesType, Distributor, Type,
    coalesce(CASE WHEN regexp_full_match(QTY, '{num}')
                  THEN try_cast(trunc(try_cast(QTY AS DOUBLE)) AS BIGINT) END, 0) AS QTY,
    coalesce(
      CASE WHEN regexp_full_match(SalesDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           THEN CAST(try_strptime(SalesDate, '%d/%m/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(SalesDate, '{num}')
            AND try_cast(SalesDate AS DOUBLE) BETWEEN -100000 AND 150000
           THEN DATE '1899-12-30' + CAST(floor(try_cast(SalesDate AS DOUBLE)) AS INTEGER) END) AS d
  FROM feed
)
SELECT src_file,
  CASE WHEN d IS NULL OR d NOT BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN 'bad_date'
       WHEN SalesType IS NULL OR SalesType NOT IN ('Sellout', 'Seltru') THEN 'sale_type'
       WHEN Distributor = 'NAGEM_BRANDSHOP' THEN 'excluded_distributor'
       WHEN Type IS NULL OR Type NOT IN ('MON', 'LFD', 'MOBILE', 'TABLET', 'NOTE PC') THEN 'product_type'
       ELSE 'kept' END AS reason,
  count(*) AS lines, CAST(sum(QTY) AS BIGINT) AS units
FROM typed GROUP BY ALL
