"""Column expressions that type and normalise delivered feed values.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen.  Each takes and returns a ``Column``; NULL in gives NULL (or the
documented default) out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellstar import schemas as S

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Day/month/year text with one- or two-digit day and month and a four-digit year.
DMY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str, tokens=S.NA_TOKENS) -> Column:
    """A cell exactly equal to a missing-value token becomes NULL."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def na_to_null_text(name: str, tokens=S.NA_TOKENS) -> Column:
    """``na_to_null`` of a column by name, read as text.

    Built as one SQL expression, which keeps a wide feed's projection cheap
    to construct.
    """
    ref = "`" + name.replace("`", "``") + "`"
    listed = ", ".join(_sql_text(t) for t in tokens)
    return F.expr(f"CASE WHEN CAST({ref} AS STRING) IN ({listed}) THEN NULL "
                  f"ELSE CAST({ref} AS STRING) END")


def decimal_number(c: Column | str) -> Column:
    """The text as a double when it is a plain decimal number, else NULL.

    Spark's own cast also reads ``5d``, ``inf`` or surrounding blanks; the
    pattern keeps those out.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def coerce_quantity(c: Column | str) -> Column:
    """Units as a long: decimals truncate toward zero; junk, NULL or overflow give 0.

    Whole numbers are read as such, since a double cannot tell large ones apart.
    """
    whole = F.when(_col(c).rlike(r"^[+-]?[0-9]+\z"), _col(c).try_cast("long"))
    return F.coalesce(whole, decimal_number(c).try_cast("long"), F.lit(0).cast("long"))


def quantity_is_readable(c: Column | str) -> Column:
    """True when the quantity text is a finite plain decimal number."""
    n = decimal_number(c)
    return n.isNotNull() & (F.abs(n) != F.lit(float("inf")))


def in_date_range(d: Column | str) -> Column:
    """A date outside the years that the store can hold becomes NULL."""
    d = _col(d)
    return F.when(d.between(F.lit(S.MIN_DATE).cast("date"), F.lit(S.MAX_DATE).cast("date")), d)


def serial_date(number: Column | str) -> Column:
    """The date of a spreadsheet day number (days after 1899-12-30, fraction dropped)."""
    n = _col(number)
    # Bound the day count before date_add so an out-of-range serial cannot overflow.
    days = F.when(n.between(-100000.0, 150000.0), F.floor(n).cast("int"))
    return F.date_add(F.lit(S.SERIAL_EPOCH).cast("date"), days)


def dmy_date(c: Column | str) -> Column:
    """Day-first text ``d/M/yyyy`` naming a real date, else NULL."""
    c = _col(c)
    # Spark reads year-first text much faster than text with a pattern.
    year_first = F.concat_ws("-", F.substring_index(c, "/", -1),
                             F.substring_index(F.substring_index(c, "/", 2), "/", -1), F.substring_index(c, "/", 1))
    return F.when(c.rlike(DMY_PATTERN), year_first.try_cast("date"))


def written_date(c: Column | str, number: Column | str) -> Column:
    """The date that a text names, day first or as a day number; ``number`` is its ``decimal_number``."""
    return F.coalesce(dmy_date(c), serial_date(number))


def normalize_date(c: Column | str) -> Column:
    """Sale date from day-first text or from a spreadsheet serial, decided per value."""
    return in_date_range(written_date(c, decimal_number(c)))


def without_marks(c: Column | str) -> Column:
    """A tax id without '.', '/' and '-'."""
    c = _col(c)
    for mark in "./-":
        c = F.replace(c, F.lit(mark))
    return c


def blank_to_null(c: Column | str) -> Column:
    """Text with no non-space character becomes NULL."""
    c = _col(c)
    return F.when(F.ltrim(c, F.lit(" \t\n\x0b\f\r")) != "", c)


def strip_code(c: Column | str) -> Column:
    """A tax id without '.', '/' and '-'; a code with no non-space character is NULL."""
    return blank_to_null(without_marks(c))


def pad_code(c: Column | str, width: int = S.CNPJ_WIDTH) -> Column:
    """Left-pad with zeros to ``width`` characters; longer codes are kept whole."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), F.lit("0"))


def clean_cnpj(c: Column | str) -> Column:
    """Tier-1 or tier-2 code: stripped, blank to NULL, zero-padded to 14."""
    return pad_code(strip_code(c))


def resolve_reseller(tier2: Column, end_customer: Column, tier1: Column) -> Column:
    """The reseller code: tier 2, else end customer, else tier 1 (all cleaned)."""
    return F.coalesce(tier2, end_customer, tier1)


def business_key(distributor: Column, invoice: Column, pn: Column, sales_date: Column,
                 qty: Column) -> Column:
    """``Distributor_Invoice_PN_yyyyMMdd_QTY``; NULL when distributor or part is missing.

    A missing invoice is spelled ``nan`` in the key, as stored keys have always been.
    """
    # Years have four digits (see ``in_date_range``), so this is the date's text, without a formatter.
    day = F.year(sales_date) * 10000 + F.month(sales_date) * 100 + F.dayofmonth(sales_date)
    return F.concat(
        distributor, F.lit("_"),
        F.coalesce(invoice, F.lit("nan")), F.lit("_"),
        pn, F.lit("_"),
        day.cast("string"), F.lit("_"),
        qty.cast("string"),
    )


def line_key(business_key_col: Column | str) -> Column:
    """The business key without its trailing ``_QTY`` part."""
    return F.regexp_extract(_col(business_key_col), r"(?s)^(.*)_[^_]*\z", 1)


def fits_width(c: Column | str, width: int) -> Column:
    """False when the text has more than ``width`` characters (code points); NULL fits."""
    c = _col(c)
    return c.isNull() | (F.length(c) <= width)


def fits_int(c: Column | str) -> Column:
    """False when the value is outside the 32-bit signed range; NULL fits."""
    c = _col(c)
    return c.isNull() | c.between(S.INT_MIN, S.INT_MAX)
