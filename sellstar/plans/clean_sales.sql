-- Clean sales lines of one batch, in DuckDB SQL, over the feed tables
-- mon_feed and mob_feed: an independent statement of the cleaning rules.
WITH feed AS (
{feed_ingest}
),
typed AS (
  SELECT * REPLACE (
    coalesce(CASE WHEN regexp_full_match(QTY, '{num}')
                  THEN try_cast(trunc(try_cast(QTY AS DOUBLE)) AS BIGINT) END, 0) AS QTY,
    CASE WHEN coalesce(
           CASE WHEN regexp_full_match(SalesDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(SalesDate, '%d/%m/%Y') AS DATE) END,
           CASE WHEN regexp_full_match(SalesDate, '{num}')
                 AND try_cast(SalesDate AS DOUBLE) BETWEEN -100000 AND 150000
                THEN DATE '1899-12-30' + CAST(floor(try_cast(SalesDate AS DOUBLE)) AS INTEGER) END)
         BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
         THEN coalesce(
           CASE WHEN regexp_full_match(SalesDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(SalesDate, '%d/%m/%Y') AS DATE) END,
           CASE WHEN regexp_full_match(SalesDate, '{num}')
                 AND try_cast(SalesDate AS DOUBLE) BETWEEN -100000 AND 150000
                THEN DATE '1899-12-30' + CAST(floor(try_cast(SalesDate AS DOUBLE)) AS INTEGER) END)
    END AS SalesDate)
  FROM feed
),
kept AS (
  SELECT * FROM typed
  WHERE SalesDate IS NOT NULL
    AND SalesType IN ('Sellout', 'Seltru')
    AND Distributor IS DISTINCT FROM 'NAGEM_BRANDSHOP'
    AND Type IN ('MON', 'LFD', 'MOBILE', 'TABLET', 'NOTE PC')
),
stripped AS (
  SELECT * REPLACE (
    CASE WHEN regexp_matches(translate(Tier1_PartnerCode, './-', ''), '\S')
         THEN translate(Tier1_PartnerCode, './-', '') END AS Tier1_PartnerCode,
    CASE WHEN regexp_matches(translate(Tier2_PartnerCode, './-', ''), '\S')
         THEN translate(Tier2_PartnerCode, './-', '') END AS Tier2_PartnerCode,
    CASE WHEN regexp_matches(translate(EndCustomer_Code, './-', ''), '\S')
         THEN translate(EndCustomer_Code, './-', '') END AS EndCustomer_Code)
  FROM kept
),
padded AS (
  SELECT * REPLACE (
    CASE WHEN length(Tier1_PartnerCode) < 14 THEN lpad(Tier1_PartnerCode, 14, '0')
         ELSE Tier1_PartnerCode END AS Tier1_PartnerCode,
    CASE WHEN length(Tier2_PartnerCode) < 14 THEN lpad(Tier2_PartnerCode, 14, '0')
         ELSE Tier2_PartnerCode END AS Tier2_PartnerCode)
  FROM stripped
)
SELECT src_file, line_no, Tier1_PartnerCode, Distributor, Tier2_PartnerCode, EndCustomer_Code,
  SalesDate, Invoice_Number, PN, QTY, SalesType, Type, Tier2_PartnerState, Tier2_PartnerCity,
  EndCustomer_State, EndCustomer_City, EndCustomer_Name, EndCustomer_ZipCode,
  Branch AS Tier2_PartnerName, Tier2_PartnerZipCode, Projeto, Week, LFD AS LFD_Flag,
  coalesce(Tier2_PartnerCode, EndCustomer_Code, Tier1_PartnerCode) AS cnpj_revenda,
  Distributor || '_' || coalesce(Invoice_Number, 'nan') || '_' || PN || '_'
    || strftime(SalesDate, '%Y%m%d') || '_' || CAST(QTY AS VARCHAR) AS chave_negocio
FROM padded
