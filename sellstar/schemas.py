"""Column contracts, stored widths and the business rules of the sell-out star.

Every feed field is read as text.  The stored star follows the relational
model the weekly load has always published: five dimensions keyed by
surrogate integers and one fact keyed by ``fato_id`` with the business key
``chave_negocio``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 feed columns a delivery must carry, in contract order.
FEED_COLUMNS = [
    "Tier1_PartnerCode", "Distributor", "Tier2_PartnerCode",
    "EndCustomer_Code", "SalesDate", "Invoice_Number",
    "PN", "QTY", "SalesType", "Type",
    "Tier2_PartnerState", "Tier2_PartnerCity",
    "EndCustomer_State", "EndCustomer_City",
    "EndCustomer_Name", "EndCustomer_ZipCode",
    "Branch",
    "Tier2_PartnerZipCode",
    "Projeto", "Week", "LFD",
]

# Feed columns that a layout may lack; they are then read as NULL.
OPTIONAL_FEED_COLUMNS = ("LFD",)

# Cells that mean "missing" in a delivered feed (the customary CSV NA tokens).
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Business rules; each job takes them as parameters with these defaults.
KEPT_SALE_TYPES = ("Sellout", "Seltru")
KEPT_PRODUCT_TYPES = ("MON", "LFD", "MOBILE", "TABLET", "NOTE PC")
EXCLUDED_DISTRIBUTOR = "NAGEM_BRANDSHOP"
RESELLER_NATURE = "Venda/Revenda Raiz"
CNPJ_WIDTH = 14
SERIAL_EPOCH = "1899-12-30"
# Dates a line may carry; anything outside is treated as unreadable.
MIN_DATE = "1677-09-22"
MAX_DATE = "2262-04-11"
INT_MIN = -2147483648
INT_MAX = 2147483647

# Source order of feed lines: feed rank, then line position in the file.
ORDER_COLUMNS = ("src_file", "line_no")
FEED_RANKS = {"mon": 0, "mob": 1}

FEED_SCHEMA = T.StructType(
    [T.StructField("src_file", T.IntegerType(), False),
     T.StructField("line_no", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS]
)

CLEAN_COLUMNS = [
    "src_file", "line_no", "Tier1_PartnerCode", "Distributor", "Tier2_PartnerCode",
    "EndCustomer_Code", "SalesDate", "Invoice_Number", "PN", "QTY", "SalesType", "Type",
    "Tier2_PartnerState", "Tier2_PartnerCity", "EndCustomer_State", "EndCustomer_City",
    "EndCustomer_Name", "EndCustomer_ZipCode", "Tier2_PartnerName", "Tier2_PartnerZipCode",
    "Projeto", "Week", "LFD_Flag", "cnpj_revenda", "chave_negocio",
]

FACT_COLUMNS = [
    "chave_negocio", "data_key", "tipo_venda_key", "produto_key",
    "id_revenda", "id_cf_raiz", "id_skus", "id_dist",
    "QTY", "Invoice_Number", "Projeto",
]
RESERVED_ID_COLUMNS = ["id_revenda", "id_cf_raiz", "id_skus", "id_dist"]


_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
          "DATE": T.DateType(), "DOUBLE": T.DoubleType()}


def _struct(spec: str) -> T.StructType:
    """A nullable struct from ``"name TYPE, name TYPE, ..."``."""
    fields = [part.split() for part in spec.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in fields])


# Stored star tables, as the store keeps them.
STORED_SCHEMAS: dict[str, T.StructType] = {
    "star_date": _struct(
        "data_key BIGINT, SalesDate DATE, Dia INT, Mes INT, Ano INT, Semana_Fiscal STRING"),
    "star_sale_type": _struct("tipo_venda_key BIGINT, SalesType STRING, Descricao STRING"),
    "star_product": _struct("produto_key BIGINT, PN STRING, Type STRING, LFD_Flag STRING"),
    "star_reseller": _struct(
        "drevenda_key BIGINT, cnpj_revenda STRING, distributor_name STRING, "
        "tier1_partner_code STRING, tier2_partner_name STRING, estado STRING, "
        "cidade STRING, Natureza STRING"),
    "star_distributor": _struct(
        "ddist_key BIGINT, nome_distribuidor STRING, cnpj_distribuidor STRING"),
    "star_fact": _struct(
        "fato_id BIGINT, chave_negocio STRING, data_key BIGINT, tipo_venda_key BIGINT, "
        "produto_key BIGINT, id_revenda INT, id_cf_raiz INT, id_skus INT, id_dist INT, "
        "QTY BIGINT, Invoice_Number STRING, Projeto STRING"),
}
STAR_TABLES = tuple(STORED_SCHEMAS)
DIMENSION_TABLES = ("star_date", "star_sale_type", "star_product", "star_reseller",
                    "star_distributor")

# Surrogate key and natural key of each stored table.
SURROGATE_KEYS = {
    "star_date": "data_key", "star_sale_type": "tipo_venda_key",
    "star_product": "produto_key", "star_reseller": "drevenda_key",
    "star_distributor": "ddist_key", "star_fact": "fato_id",
}
NATURAL_KEYS = {
    "star_date": "SalesDate", "star_sale_type": "SalesType", "star_product": "PN",
    "star_reseller": "cnpj_revenda", "star_distributor": "nome_distribuidor",
    "star_fact": "chave_negocio",
}

# Declared VARCHAR widths of the stored columns, in characters.
STORED_WIDTHS: dict[str, dict[str, int]] = {
    "star_date": {"Semana_Fiscal": 10},
    "star_sale_type": {"SalesType": 50, "Descricao": 100},
    "star_product": {"PN": 100, "Type": 50, "LFD_Flag": 10},
    "star_reseller": {"cnpj_revenda": 18, "distributor_name": 100, "tier1_partner_code": 18,
                      "tier2_partner_name": 100, "estado": 5, "cidade": 100, "Natureza": 50},
    "star_distributor": {"nome_distribuidor": 100, "cnpj_distribuidor": 18},
    "star_fact": {"chave_negocio": 255, "Invoice_Number": 50, "Projeto": 50},
}
# Stored columns declared INT: their values must fit a 32-bit signed integer.
STORED_INT_COLUMNS: dict[str, list[str]] = {
    "star_date": ["Dia", "Mes", "Ano"],
    "star_fact": ["id_revenda", "id_cf_raiz", "id_skus", "id_dist", "QTY"],
}

# Widths that make the load refuse a clean line (values that reach the fact or
# the date, sale-type and product dimensions), checked in this order.
LINE_WIDTHS = [
    ("chave_negocio", 255), ("PN", 100), ("Invoice_Number", 50), ("Projeto", 50),
    ("SalesType", 50), ("Type", 50), ("LFD_Flag", 10), ("Week", 10),
]

# Batch dimension output schemas (keys are 32-bit, numbered per batch).
BATCH_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _struct(
        "SalesDate DATE, Semana_Fiscal STRING, Dia INT, Mes INT, Ano INT, data_key INT"),
    "dim_sale_type": _struct("SalesType STRING, tipo_venda_key INT"),
    "dim_product": _struct("PN STRING, Type STRING, LFD_Flag STRING, produto_key INT"),
    "dim_reseller": _struct(
        "cnpj_revenda STRING, distributor_name STRING, tier1_partner_code STRING, "
        "tier2_partner_name STRING, estado STRING, cidade STRING, Natureza STRING, "
        "drevenda_key INT"),
    "dim_distributor": _struct(
        "nome_distribuidor STRING, cnpj_distribuidor STRING, ddist_key INT"),
}

# Backup sheet (folder) name of each batch dimension.
SHEET_NAMES = {
    "dim_date": "Ddata", "dim_sale_type": "Dtipovenda", "dim_product": "Dproduto",
    "dim_reseller": "Drevenda", "dim_distributor": "Ddistribuidor",
}
