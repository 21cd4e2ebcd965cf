"""A small delivery traced by hand: CSV in, batch star and loaded star out.

All rows below are made up for the test (names, tax ids, invoices).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from sellstar import schemas as S
from sellstar.plans import load as L
from sellstar.plans import model as M
from sellstar.plans.clean import clean_sales
from sellstar.plans.weekly import seed_store, weekly_load
from sellstar.sources.feeds import (FeedLayoutError, MissingFeedError, ingest_feeds,
                                    ragged_csv_lines, read_csv_feed)
from sellstar.sources.store import TableStore

MON_CSV = """\
Tier1_PartnerCode;Distributor;Tier2_PartnerCode;EndCustomer_Code;SalesDate;Invoice_Number;PN;QTY;SalesType;Type;Tier2_PartnerState;Tier2_PartnerCity;EndCustomer_State;EndCustomer_City;EndCustomer_Name;EndCustomer_ZipCode;Branch;Tier2_PartnerZipCode;Projeto;Week;LFD
11.111.111/0001-11;ALFA;22.222.222/0001-22;123.456.789-00;02/10/2025;NF1;M-24;10;Sellout;MON;SP;São Paulo;;;;;Loja Um;;P1;W40;N
11.111.111/0001-11;ALFA;333000133;123.456.789-00;1/10/2025;NF2;L-55;2.9;Seltru;LFD;RJ;Niterói;;;;;Loja Dois;;;W40;Y
44.444.444/0001-44;BETA;  .   .   /    -  ;987.654.321-00;02/10/2025;NF3;M-24;abc;Sellout;LFD;MG;Betim;;;;;Loja Três;;P2;W40;Y
11.111.111/0001-11;ALFA;22.222.222/0001-22;123.456.789-00;02/10/2025;NF1;M-24;10;Seltru;MON;PR;Curitiba;;;;;Loja Nova;;P9;W40;N
11.111.111/0001-11;ALFA;22.222.222/0001-22;123.456.789-00;31/02/2025;NF4;M-24;1;Sellout;MON;SP;São Paulo;;;;;Loja Um;;P1;W09;N
11.111.111/0001-11;ALFA;22.222.222/0001-22;123.456.789-00;02/10/2025;NF5;M-24;1;Sellin;MON;SP;São Paulo;;;;;Loja Um;;P1;W40;N
66.666.666/0001-66;NAGEM_BRANDSHOP;22.222.222/0001-22;123.456.789-00;02/10/2025;NF6;M-24;1;Sellout;MON;SP;São Paulo;;;;;Loja Um;;P1;W40;N
11.111.111/0001-11;ALFA;22.222.222/0001-22;123.456.789-00;02/10/2025;NF7;A-01;1;Sellout;ACC;SP;São Paulo;;;;;Loja Um;;P1;W40;N
11.111.111/0001-11;ALFA;22.222.222/0001-22;123.456.789-00;02/10/2025;NF8;M-24;1;sellout;MON;SP;São Paulo;;;;;Loja Um;;P1;W40;N
"""

MOB_CSV = """\
SalesDate;Week;Distributor;Tier1_PartnerCode;Tier2_PartnerCode;EndCustomer_Code;Invoice_Number;PN;QTY;SalesType;Type;Branch;Tier2_PartnerState;Tier2_PartnerCity;Tier2_PartnerZipCode;EndCustomer_State;EndCustomer_City;EndCustomer_Name;EndCustomer_ZipCode;Projeto;Extra
45931;W40;BETA;44.444.444/0001-44;22.222.222/0001-22;123.456.789-00;NF9;T-10;-1;Sellout;TABLET;Loja Um;SP;São Paulo;;;;;;N/A;x
45936.75;W41;BETA;44.444.444/0001-44;55.555.555/0001-55;123.456.789-00;;N-15;7;Seltru;NOTE PC;Loja Cinco;BA;Ilhéus;;;;;;P3;x
;W41;BETA;44.444.444/0001-44;55.555.555/0001-55;123.456.789-00;NF11;S-01;3;Sellout;MOBILE;Loja Cinco;BA;Ilhéus;;;;;;P3;x
"""


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


@pytest.fixture(scope="module")
def delivery():
    folder = tempfile.mkdtemp(prefix="golden-")
    return _write(folder, "mon.csv", MON_CSV), _write(folder, "mob.csv", MOB_CSV)


@pytest.fixture(scope="module")
def clean(spark, delivery):
    return clean_sales(ingest_feeds(spark, *delivery, fmt="csv"))


def _rows(df, order=None):
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r)) if order is None \
        else rows


def test_line_numbers_follow_the_file(spark, delivery):
    feed = ingest_feeds(spark, *delivery, fmt="csv")
    got = sorted((r.src_file, r.line_no) for r in feed.select("src_file", "line_no").collect())
    assert got == [(0, n) for n in range(2, 11)] + [(1, n) for n in range(2, 5)]


def test_dimensions(clean):
    d = dt.date
    assert _rows(M.batch_dim_date(clean)) == _rows_of([
        (d(2025, 10, 2), "W40", 2, 10, 2025, 1), (d(2025, 10, 1), "W40", 1, 10, 2025, 2),
        (d(2025, 10, 6), "W41", 6, 10, 2025, 3)])
    assert _rows(M.batch_dim_sale_type(clean)) == _rows_of([("Sellout", 1), ("Seltru", 2)])
    assert _rows(M.batch_dim_product(clean)) == _rows_of([
        ("M-24", "MON", "N", 1), ("L-55", "LFD", "Y", 2), ("T-10", "TABLET", None, 3),
        ("N-15", "NOTE PC", None, 4)])
    nature = S.RESELLER_NATURE
    assert _rows(M.batch_dim_reseller(clean)) == _rows_of([
        ("22222222000122", "ALFA", "11111111000111", "Loja Um", "SP", "São Paulo", nature, 1),
        ("00000333000133", "ALFA", "11111111000111", "Loja Dois", "RJ", "Niterói", nature, 2),
        ("98765432100", "BETA", "44444444000144", "Loja Três", "MG", "Betim", nature, 3),
        ("55555555000155", "BETA", "44444444000144", "Loja Cinco", "BA", "Ilhéus", nature, 4)])
    assert _rows(M.batch_dim_distributor(clean)) == _rows_of([
        ("ALFA", "11111111000111", 1), ("BETA", "44444444000144", 2)])


def _rows_of(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_fact(clean):
    fact = M.batch_fact(clean, M.batch_dim_date(clean), M.batch_dim_sale_type(clean),
                        M.batch_dim_product(clean)).select(*S.FACT_COLUMNS)
    assert _rows(fact) == _rows_of([
        ("ALFA_NF1_M-24_20251002_10", 1, 1, 1, 0, 0, 0, 0, 10, "NF1", "P1"),
        ("ALFA_NF2_L-55_20251001_2", 2, 2, 2, 0, 0, 0, 0, 2, "NF2", None),
        ("BETA_NF3_M-24_20251002_0", 1, 1, 1, 0, 0, 0, 0, 0, "NF3", "P2"),
        ("ALFA_NF1_M-24_20251002_10", 1, 2, 1, 0, 0, 0, 0, 10, "NF1", "P9"),
        ("BETA_NF9_T-10_20251001_-1", 2, 1, 3, 0, 0, 0, 0, -1, "NF9", None),
        ("BETA_nan_N-15_20251006_7", 3, 2, 4, 0, 0, 0, 0, 7, None, "P3")])


def test_flagship(clean):
    assert _rows(M.units_by_week_type_sale_type(clean)) == _rows_of([
        (2025, "W40", "LFD", "Seltru", 2, 1), (2025, "W40", "MON", "Sellout", 0, 1),
        (2025, "W40", "MON", "Seltru", 10, 1), (2025, "W40", "TABLET", "Sellout", -1, 1),
        (2025, "W41", "NOTE PC", "Seltru", 7, 1)])


def _second_delivery(folder: str) -> tuple[str, str]:
    """Copies of the first delivery's second line, each with one change."""
    header, _, line2 = MON_CSV.splitlines()[:3]
    fields = line2.split(";")
    cols = header.split(";")

    def changed(**values):
        out = list(fields)
        for name, value in values.items():
            out[cols.index(name)] = value
        return ";".join(out)

    mon = "\n".join([header, changed(Projeto="P7"), changed(QTY="3"),
                     changed(PN="L-65", SalesDate="07/10/2025", Week="W41"),
                     changed(Distributor="")]) + "\n"
    mob = MOB_CSV.splitlines()[0] + "\n"
    return _write(folder, "mon2.csv", mon), _write(folder, "mob2.csv", mob)


def test_two_loads_and_a_reload(spark, delivery):
    root = tempfile.mkdtemp(prefix="golden-store-")
    store = TableStore(spark, root)
    seed_store(store, {})
    first = weekly_load(spark, *delivery, root, fmt="csv")
    assert sorted((r.fato_id, r.chave_negocio) for r in first.collect()) == [
        (1, "ALFA_NF1_M-24_20251002_10"), (2, "ALFA_NF2_L-55_20251001_2"),
        (3, "BETA_NF3_M-24_20251002_0"), (4, "BETA_NF9_T-10_20251001_-1"),
        (5, "BETA_nan_N-15_20251006_7")]
    row1 = [r for r in first.collect() if r.fato_id == 1][0]
    assert (row1.tipo_venda_key, row1.Projeto) == (2, "P9")

    second_delivery = _second_delivery(tempfile.mkdtemp(prefix="golden2-"))
    second = {r.fato_id: r for r in weekly_load(spark, *second_delivery, root,
                                                fmt="csv").collect()}
    assert len(second) == 7
    assert second[2].Projeto == "P7"
    assert (second[2].data_key, second[2].tipo_venda_key, second[2].produto_key) == (2, 2, 2)
    assert second[6].chave_negocio == "ALFA_NF2_L-55_20251001_3"
    assert second[7].chave_negocio == "ALFA_NF2_L-65_20251007_2"
    assert (second[7].produto_key, second[7].data_key) == (5, 4)
    rejects = TableStore(spark, root).read("load_rejects").collect()
    assert [(r.line_no, r.reason) for r in rejects] == [(5, "null_key")]
    assert TableStore(spark, root).read("ragged_lines").count() == 0

    before = {n: _rows(TableStore(spark, root).read(n)) for n in S.STAR_TABLES}
    weekly_load(spark, *second_delivery, root, fmt="csv")
    after = {n: _rows(TableStore(spark, root).read(n)) for n in S.STAR_TABLES}
    assert before == after


def test_missing_feed_fails_unless_empty_is_asked(spark, delivery):
    with pytest.raises(MissingFeedError):
        ingest_feeds(spark, delivery[0], delivery[1] + ".absent", fmt="csv")
    feed = ingest_feeds(spark, delivery[0], delivery[1] + ".absent", fmt="csv",
                        on_missing="empty")
    assert feed.count() == 0  # half a delivery is none
    empty = clean_sales(ingest_feeds(spark, "/nonexistent/a", "/nonexistent/b",
                                     on_missing="empty"))
    assert empty.count() == 0
    assert M.batch_dim_date(empty).count() == 0


def test_absent_contract_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="golden-bad-")
    lines = MON_CSV.splitlines()
    header = lines[0].replace("Week;", "Semana;")
    path = _write(folder, "bad.csv", "\n".join([header, *lines[1:]]) + "\n")
    with pytest.raises(FeedLayoutError):
        ingest_feeds(spark, path, path, fmt="csv")


def test_rejects_and_accepted_lines_partition_clean_lines(clean):
    rejects = L.load_rejects(clean).count()
    accepted = L.accepted_lines(clean).count()
    assert rejects + accepted == clean.count()


def test_ragged_lines_are_reported_and_only_short_ones_kept(spark):
    folder = tempfile.mkdtemp(prefix="golden-ragged-")
    lines = MON_CSV.splitlines()
    short = ";".join(lines[1].split(";")[:10])
    long = lines[2] + ";extra"
    path = _write(folder, "ragged.csv", "\n".join([lines[0], short, long, *lines[3:]]) + "\n")
    ragged = ragged_csv_lines(spark, path, 0).collect()
    assert sorted((r.line_no, r.raw_line) for r in ragged) == [(2, short), (3, long)]
    feed = ingest_feeds(spark, path, path, fmt="csv")
    assert feed.filter("src_file = 0").count() == 8
    row = feed.filter("src_file = 0 AND line_no = 2").first()
    assert row.Type == "MON" and row.Tier2_PartnerState is None


def test_files_of_one_feed_keep_their_own_column_order(spark, tmp_path):
    lines = MON_CSV.splitlines()
    turned = [";".join(reversed(line.split(";"))) for line in (lines[0], lines[2])]
    (tmp_path / "a.csv").write_text("\n".join([lines[0], lines[1].replace("ALFA", '"AL\nFA"', 1)]) + "\n")
    (tmp_path / "b.csv").write_text("\n".join(turned))
    feed = read_csv_feed(spark, str(tmp_path), 0).orderBy("line_no").collect()
    other = ingest_feeds(spark, _write(str(tmp_path), "whole", MON_CSV), str(tmp_path / "none"), on_missing="empty",
                         fmt="csv")
    assert other.count() == 0
    assert [r.line_no for r in feed] == [2, 4] and feed[0].Distributor == "AL\nFA"
    whole = read_csv_feed(spark, str(tmp_path / "whole"), 0).where("line_no = 3").first()
    assert tuple(feed[1])[2:] == tuple(whole)[2:]
