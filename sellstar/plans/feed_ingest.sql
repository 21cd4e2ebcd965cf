-- Raw lines of both feeds aligned by column name, in DuckDB SQL: missing-value
-- tokens become NULL and the mobile feed's absent LFD is NULL.
SELECT 0 AS src_file, line_no,
  CASE WHEN Tier1_PartnerCode IN ({na}) THEN NULL ELSE Tier1_PartnerCode END AS Tier1_PartnerCode,
  CASE WHEN Distributor IN ({na}) THEN NULL ELSE Distributor END AS Distributor,
  CASE WHEN Tier2_PartnerCode IN ({na}) THEN NULL ELSE Tier2_PartnerCode END AS Tier2_PartnerCode,
  CASE WHEN EndCustomer_Code IN ({na}) THEN NULL ELSE EndCustomer_Code END AS EndCustomer_Code,
  CASE WHEN SalesDate IN ({na}) THEN NULL ELSE SalesDate END AS SalesDate,
  CASE WHEN Invoice_Number IN ({na}) THEN NULL ELSE Invoice_Number END AS Invoice_Number,
  CASE WHEN PN IN ({na}) THEN NULL ELSE PN END AS PN,
  CASE WHEN QTY IN ({na}) THEN NULL ELSE QTY END AS QTY,
  CASE WHEN SalesType IN ({na}) THEN NULL ELSE SalesType END AS SalesType,
  CASE WHEN Type IN ({na}) THEN NULL ELSE Type END AS Type,
  CASE WHEN Tier2_PartnerState IN ({na}) THEN NULL ELSE Tier2_PartnerState END AS Tier2_PartnerState,
  CASE WHEN Tier2_PartnerCity IN ({na}) THEN NULL ELSE Tier2_PartnerCity END AS Tier2_PartnerCity,
  CASE WHEN EndCustomer_State IN ({na}) THEN NULL ELSE EndCustomer_State END AS EndCustomer_State,
  CASE WHEN EndCustomer_City IN ({na}) THEN NULL ELSE EndCustomer_City END AS EndCustomer_City,
  CASE WHEN EndCustomer_Name IN ({na}) THEN NULL ELSE EndCustomer_Name END AS EndCustomer_Name,
  CASE WHEN EndCustomer_ZipCode IN ({na}) THEN NULL ELSE EndCustomer_ZipCode END AS EndCustomer_ZipCode,
  CASE WHEN Branch IN ({na}) THEN NULL ELSE Branch END AS Branch,
  CASE WHEN Tier2_PartnerZipCode IN ({na}) THEN NULL ELSE Tier2_PartnerZipCode END AS Tier2_PartnerZipCode,
  CASE WHEN Projeto IN ({na}) THEN NULL ELSE Projeto END AS Projeto,
  CASE WHEN Week IN ({na}) THEN NULL ELSE Week END AS Week,
  CASE WHEN LFD IN ({na}) THEN NULL ELSE LFD END AS LFD
FROM mon_feed
UNION ALL
SELECT 1 AS src_file, line_no,
  CASE WHEN Tier1_PartnerCode IN ({na}) THEN NULL ELSE Tier1_PartnerCode END,
  CASE WHEN Distributor IN ({na}) THEN NULL ELSE Distributor END,
  CASE WHEN Tier2_PartnerCode IN ({na}) THEN NULL ELSE Tier2_PartnerCode END,
  CASE WHEN EndCustomer_Code IN ({na}) THEN NULL ELSE EndCustomer_Code END,
  CASE WHEN SalesDate IN ({na}) THEN NULL ELSE SalesDate END,
  CASE WHEN Invoice_Number IN ({na}) THEN NULL ELSE Invoice_Number END,
  CASE WHEN PN IN ({na}) THEN NULL ELSE PN END,
  CASE WHEN QTY IN ({na}) THEN NULL ELSE QTY END,
  CASE WHEN SalesType IN ({na}) THEN NULL ELSE SalesType END,
  CASE WHEN Type IN ({na}) THEN NULL ELSE Type END,
  CASE WHEN Tier2_PartnerState IN ({na}) THEN NULL ELSE Tier2_PartnerState END,
  CASE WHEN Tier2_PartnerCity IN ({na}) THEN NULL ELSE Tier2_PartnerCity END,
  CASE WHEN EndCustomer_State IN ({na}) THEN NULL ELSE EndCustomer_State END,
  CASE WHEN EndCustomer_City IN ({na}) THEN NULL ELSE EndCustomer_City END,
  CASE WHEN EndCustomer_Name IN ({na}) THEN NULL ELSE EndCustomer_Name END,
  CASE WHEN EndCustomer_ZipCode IN ({na}) THEN NULL ELSE EndCustomer_ZipCode END,
  CASE WHEN Branch IN ({na}) THEN NULL ELSE Branch END,
  CASE WHEN Tier2_PartnerZipCode IN ({na}) THEN NULL ELSE Tier2_PartnerZipCode END,
  CASE WHEN Projeto IN ({na}) THEN NULL ELSE Projeto END,
  CASE WHEN Week IN ({na}) THEN NULL ELSE Week END,
  CAST(NULL AS VARCHAR)
FROM mob_feed
