"""Repairing the stored fact, and the star as tables of the catalog."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException

from sellstar import jobs
from sellstar import schemas as S
from sellstar.plans import catalog, checks, repair


@pytest.fixture(params=["small", "odd"])
def star(spark, request):
    folder = request.getfixturevalue(request.param)
    return {name: jobs.read_table(spark, folder, name) for name in S.STAR_TABLES}


def test_repaired_fact_meets_every_constraint(star):
    split = repair.split_stored_fact(star).cache()
    fact, out = repair.repaired(split), repair.quarantined(split)
    fixed = star | {"star_fact": fact}
    for check in (checks.check_not_null, checks.check_unique, checks.check_domains):
        assert not check(fixed).where("table_name = 'star_fact'").count()
    assert not checks.check_foreign_keys(fixed).count()
    stored = star["star_fact"].collect()
    assert fact.count() + out.count() == len(stored)
    assert not Counter(tuple(r)[:-1] for r in out.collect()) - Counter(map(tuple, stored))
    again = repair.split_stored_fact(fixed)
    assert Counter(map(tuple, repair.repaired(again).collect())) == Counter(map(tuple, fact.collect()))

    # Facts with one key: the smallest id and the newest values.
    unfit = {r.fato_id for r in out.where("reason NOT LIKE '%newer%'").collect()}
    groups = defaultdict(list)
    for row in stored:
        if row.fato_id not in unfit:
            groups[row.chave_negocio].append(row)
    kept = {r.chave_negocio: r for r in fact.collect()}
    for key, rows in groups.items():
        assert kept[key].fato_id == min(r.fato_id for r in rows)
        assert kept[key].Projeto in {r.Projeto for r in rows if r.fato_id == max(r.fato_id for r in rows)}


def test_key_must_end_in_its_own_date_and_quantity(spark, small):
    star = {name: jobs.read_table(spark, small, name) for name in S.STAR_TABLES}
    row = star["star_fact"].first().asDict()
    wrong = row | {"fato_id": 10**9, "QTY": row["QTY"] + 1}
    star["star_fact"] = spark.createDataFrame([row, wrong], star["star_fact"].schema)
    found = {r.fato_id: r.reason for r in repair.split_stored_fact(star).collect()}
    assert found[10**9] == "chave_negocio: not_its_date_and_quantity" and found[row["fato_id"]] is None


def test_catalog_tables_hold_the_star_and_refuse_wide_values(spark, small, tmp_path):
    star = {name: jobs.read_table(spark, small, name) for name in S.STAR_TABLES}
    wide = star["star_fact"].first().asDict() | {"Projeto": "x" * 51}
    star["star_fact"] = star["star_fact"].unionByName(spark.createDataFrame([wide], star["star_fact"].schema))
    for run in ("first", "second"):
        counts = {r.table_name: (r.loaded, r.refused)
                  for r in catalog.create_star_tables(spark, star, str(tmp_path / run)).collect()}
        for table, name in catalog.TABLE_NAMES.items():
            loaded, refused = counts[name]
            assert loaded + refused == star[table].count() and spark.table(name).count() == loaded
    assert counts["fsellout"][1] > 0
    before = spark.table("dim_produto").count()
    with pytest.raises(PySparkException):
        spark.sql(f"INSERT INTO dim_produto VALUES (1, '{'x' * 101}', 'MON', 'Y')")
    assert spark.table("dim_produto").count() == before
