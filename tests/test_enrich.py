"""Enrichment jobs against brute-force pandas versions on small tables."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from sellstar import jobs
from sellstar.plans import sql_text
from sellstar.plans.enrich import company_root, weekly_units_forecast
from tests.conftest import duck


@pytest.fixture(scope="module")
def small_con(small):
    return duck(small)


def _clean(con):
    return con.sql(sql_text.statement("clean_sales")).df()


def ends_in_check_digits(code, weights):
    for at in (-2, -1):
        rest = sum(int(d) * (2 + i % weights) for i, d in enumerate(reversed(code[:at]))) % 11
        if int(code[at]) != (0 if rest < 2 else 11 - rest):
            return False
    return True


def is_company(code):
    if not (isinstance(code, str) and len(code) == 14 and code.isascii() and code.isdigit()):
        return False
    return not (code.startswith("000") and ends_in_check_digits(code[3:], 10)
                and not ends_in_check_digits(code, 8))


def test_company_roots(spark):
    # Made-up ids with right check digits: a company, a person padded with zeros, a company
    # whose own id starts with zeros; then a code with wrong digits and one that is no number.
    codes = ["11222333000181", "00011144477735", "00000000000191", "00012345678901", "ABC", None]
    table = spark.createDataFrame([(c,) for c in codes], "code string")
    roots = [r[0] for r in table.select(company_root("code")).collect()]
    assert roots == ["11222333", None, "00000000", "00012345", None, None]


def test_forecast_counts_empty_weeks(spark):
    # 30 units in the first week, none in the second, 60 in the third: a line through
    # 15, 30 and 45, so 60 and 75 come next.
    fact = spark.createDataFrame([(1, 1, 1, 10), (1, 1, 1, 20), (2, 1, 1, 60)],
                                 "data_key long, produto_key long, tipo_venda_key long, QTY long")
    dates = spark.createDataFrame([(1, date(2024, 1, 3)), (2, date(2024, 1, 15))],
                                  "data_key long, SalesDate date")
    product = spark.createDataFrame([(1, "Monitor")], "produto_key long, Type string")
    sale_type = spark.createDataFrame([(1, "Sell Out")], "tipo_venda_key long, SalesType string")
    rows = weekly_units_forecast(fact, dates, product, sale_type, horizon=2).orderBy("week_ahead").collect()
    assert [(r.weeks_used, r.week_start) for r in rows] == [(3, date(2024, 1, 22)), (3, date(2024, 1, 29))]
    assert np.allclose([r.forecast_units for r in rows], [60, 75])


def test_fill_reserved_ids_matches_brute_force(spark, small, small_con):
    got = jobs.fill_reserved_ids(spark, small).toPandas().set_index("fato_id").sort_index()
    fact = small_con.sql("SELECT * FROM star_fact").df().set_index("fato_id").sort_index()
    acc = small_con.sql(sql_text.statement("accepted_lines")).df()
    acc = acc[acc.chave_negocio.notna()].sort_values(["src_file", "line_no"])
    last = acc.groupby("chave_negocio").tail(1).set_index("chave_negocio")
    res = small_con.sql("SELECT cnpj_revenda, min(drevenda_key) k FROM star_reseller "
                        "GROUP BY 1").df().set_index("cnpj_revenda")["k"]
    dist = small_con.sql("SELECT nome_distribuidor, min(ddist_key) k FROM star_distributor "
                         "GROUP BY 1").df().set_index("nome_distribuidor")["k"]
    assert len(got) == len(fact)
    for fato_id, row in fact.iterrows():
        g = got.loc[fato_id]
        key = row.chave_negocio
        if key in last.index:
            line = last.loc[key]
            code = line.cnpj_revenda
            want_rev = res.get(code, None) if isinstance(code, str) else None
            want_dist = dist.get(line.Distributor, None)
            want_root = int(line.EndCustomer_Code[:8]) if is_company(line.EndCustomer_Code) else 0
            assert g.id_revenda == (want_rev if want_rev is not None else row.id_revenda)
            assert g.id_dist == (want_dist if want_dist is not None else row.id_dist)
            assert g.id_cf_raiz == want_root
            assert g.id_skus == row.produto_key
        else:
            assert (g.id_revenda, g.id_cf_raiz, g.id_skus, g.id_dist) == \
                (row.id_revenda, row.id_cf_raiz, row.produto_key, row.id_dist)


def test_identity_groups_match_brute_force(spark, small, small_con):
    got = jobs.reseller_identity_groups(spark, small).toPandas()
    clean = _clean(small_con)
    stored = small_con.sql("SELECT cnpj_revenda FROM star_reseller").df()
    codes = pd.concat([clean.Tier2_PartnerCode, clean.EndCustomer_Code, clean.Tier1_PartnerCode,
                       stored.cnpj_revenda]).dropna().unique()
    assert sorted(got.code) == sorted(codes)
    for _, row in got.iterrows():
        code = row.code
        assert row.identity == (f"company:{code[:8]}" if is_company(code) else f"code:{code}")
        lines = ((clean.Tier2_PartnerCode == code) | (clean.EndCustomer_Code == code)
                 | (clean.Tier1_PartnerCode == code)).sum()
        assert row.lines == lines
    sizes = got.groupby("identity").code.count()
    assert (got.group_codes == got.identity.map(sizes)).all()


def test_forecast_is_the_least_squares_line(spark, small, small_con):
    got = jobs.weekly_units_forecast(spark, small).toPandas().fillna({"Type": "", "SalesType": ""})
    weekly = small_con.sql(
        "SELECT coalesce(p.Type, '') AS Type, coalesce(t.SalesType, '') AS SalesType, "
        "date_diff('day', DATE '1970-01-05', d.SalesDate) // 7 AS week, sum(f.QTY) AS units "
        "FROM star_fact f JOIN star_date d USING (data_key) "
        "LEFT JOIN star_product p USING (produto_key) "
        "LEFT JOIN star_sale_type t USING (tipo_venda_key) GROUP BY ALL").df()
    assert len(got) == 4 * len(weekly.groupby(["Type", "SalesType"]))
    for (kind, sale_type), series in weekly.groupby(["Type", "SalesType"]):
        units = series.set_index("week").units.astype(float).reindex(
            range(series.week.min(), weekly.week.max() + 1), fill_value=0.0).to_numpy()
        line = np.polyfit(np.arange(len(units)), units, min(1, len(units) - 1))
        mine = got[(got.Type == kind) & (got.SalesType == sale_type)].sort_values("week_ahead")
        assert np.allclose(mine.forecast_units, np.polyval(line, len(units) + np.arange(4)), atol=1e-6)


def test_integrity_report_holds_every_finding(spark, odd):
    report = jobs.integrity_report(spark, odd)
    counts = {r["check_name"]: r["count"] for r in report.groupBy("check_name").count().collect()}
    expected = {"not_null": jobs.check_not_null(spark, odd).count(),
                "unique": jobs.check_unique(spark, odd).count(),
                "foreign_key": jobs.check_foreign_keys(spark, odd).count(),
                "domain": jobs.check_domains(spark, odd).count()}
    assert {k: v for k, v in expected.items() if v} == counts
