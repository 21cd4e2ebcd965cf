-- Feed lines repeating an earlier line of the same feed in all contract columns, in DuckDB SQL.
WITH feed AS ({feed_ingest}),
g AS (
  SELECT src_file, line_no,
    min(line_no) OVER w AS first_line_no, count(*) OVER w AS copies
  FROM feed
  WINDOW w AS (PARTITION BY src_file, Tier1_PartnerCode, Distributor, Tier2_PartnerCode,
    EndCustomer_Code, SalesDate, Invoice_Number, PN, QTY, SalesType, Type, Tier2_PartnerState,
    Tier2_PartnerCity, EndCustomer_State, EndCustomer_City, EndCustomer_Name,
    EndCustomer_ZipCode, Branch, Tier2_PartnerZipCode, Projeto, Week, LFD)
)
SELECT src_file, line_no, first_line_no, copies FROM g WHERE line_no <> first_line_no
