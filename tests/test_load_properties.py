"""Properties of the load and of the sketches, on the small scale tables."""

from __future__ import annotations

import math
import tempfile

import pytest

from sellstar import jobs
from sellstar import schemas as S
from sellstar.plans import sql_text
from sellstar.plans.weekly import STAGES, StoppedAfter, weekly_load
from sellstar.sources.feeds import feed_paths
from sellstar.sources.store import TableStore
from tests.conftest import duck, rows_of_spark


def _store_from(spark, folder):
    store = TableStore(spark, tempfile.mkdtemp(prefix="props-store-"))
    store.adopt_many({name: f"{folder}/{name}.parquet" for name in S.STAR_TABLES})
    return store


def _snapshot(spark, root):
    store = TableStore(spark, root)
    return {name: rows_of_spark(store.read(name))
            for name in (*S.STAR_TABLES, "load_rejects")}


@pytest.fixture(scope="module")
def reference_run(spark, small):
    store = _store_from(spark, small)
    weekly_load(spark, *feed_paths(small), store.root)
    return _snapshot(spark, store.root)


def test_reload_changes_nothing(spark, small, reference_run):
    store = _store_from(spark, small)
    weekly_load(spark, *feed_paths(small), store.root)
    weekly_load(spark, *feed_paths(small), store.root)
    assert _snapshot(spark, store.root) == reference_run


@pytest.mark.parametrize("stage", [s for s in STAGES if s != "backups"])
def test_restart_after_any_stage_finishes_the_load(spark, small, reference_run, stage):
    store = _store_from(spark, small)
    with pytest.raises(StoppedAfter):
        weekly_load(spark, *feed_paths(small), store.root, stop_after=stage)
    weekly_load(spark, *feed_paths(small), store.root)
    assert _snapshot(spark, store.root) == reference_run


def test_results_do_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = rows_of_spark(jobs.fact_upsert(spark, small))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = rows_of_spark(jobs.fact_upsert(spark, small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == seventeen


def _within(estimate, exact, tolerance=0.05):
    return abs(estimate - exact) <= tolerance * exact


def test_distinct_sketches_are_close(spark, medium):
    con = duck(medium)
    clean = sql_text.statement("clean_sales")
    exact = dict(con.sql(f"SELECT Distributor, count(DISTINCT Invoice_Number) FROM ({clean}) "
                         "GROUP BY 1").fetchall())
    rows = jobs.approx_distinct_invoices_by_distributor(spark, medium).collect()
    good = sum(_within(r.invoices, exact[r.Distributor]) for r in rows)
    assert good >= 0.95 * len(rows)
    assert all(r.invoices <= r.lines for r in rows)
    dates = sql_text.statement("batch_dim_date")
    exact = {(a, w): n for a, w, n in con.sql(
        f"SELECT d.Ano, d.Semana_Fiscal, count(DISTINCT c.cnpj_revenda) FROM ({clean}) c "
        f"LEFT JOIN ({dates}) d ON c.SalesDate = d.SalesDate GROUP BY 1, 2").fetchall()}
    rows = jobs.approx_resellers_by_week(spark, medium).collect()
    good = sum(_within(r.resellers, exact[(r.Ano, r.Semana_Fiscal)]) for r in rows)
    assert good >= 0.95 * len(rows)


def test_quantiles_are_within_one_percent_of_rank(spark, medium):
    con = duck(medium)
    groups = {}
    for typ, qty in con.sql("SELECT p.Type, f.QTY FROM star_fact f "
                            "LEFT JOIN star_product p USING (produto_key)").fetchall():
        groups.setdefault(typ, []).append(qty)
    for row in jobs.approx_qty_quantiles_by_type(spark, medium).collect():
        values = sorted(groups[row.Type])
        n = len(values)
        assert row.facts == n
        for q, got in ((0.5, row.qty_p50), (0.95, row.qty_p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_load_jobs_return_the_loaded_fact(spark, small, reference_run):
    for job in (jobs.weekly_load, jobs.reload_same_batch, jobs.resume_interrupted_load):
        assert rows_of_spark(job(spark, small)) == reference_run["star_fact"]


def test_fact_parts_follow_sale_month(spark, small):
    store = _store_from(spark, small)
    weekly_load(spark, *feed_paths(small), store.root)
    parts = TableStore(spark, store.root).parts("star_fact")
    assert "" not in parts and all(len(p) == 6 or p == "none" for p in parts)
    for part, path in parts.items():
        keys = [r[0] for r in spark.read.parquet(path).select("chave_negocio").collect()]
        assert all(k.rsplit("_", 2)[1][:6] == part for k in keys)
