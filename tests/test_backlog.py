"""Deliveries over time: one merge of a backlog against one load for each delivery."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sellstar import jobs
from sellstar import schemas as S
from sellstar.plans import backlog, load
from sellstar.plans.clean import clean_sales
from sellstar.session import cut_lineage
from sellstar.sources.deliveries import delivered_lines, in_delivery_order


def rows(frame) -> Counter:
    return Counter(tuple(row) for row in frame.collect())


def one_load(accepted, star):
    """The star after one delivery, as the weekly load extends it."""
    after = {
        "star_date": load.append_dim_date(accepted, star["star_date"]),
        "star_sale_type": load.append_dim_sale_type(accepted, star["star_sale_type"]),
        "star_product": load.append_dim_product(accepted, star["star_product"]),
        "star_reseller": load.append_dim_reseller(accepted, star["star_reseller"]),
        "star_distributor": load.append_dim_distributor(accepted, star["star_distributor"])}
    after["star_fact"] = load.fact_upsert(accepted, after["star_date"], after["star_sale_type"],
                                          after["star_product"], star["star_fact"])
    return {name: cut_lineage(frame) for name, frame in after.items()}


@pytest.fixture(scope="module")
def loaded(spark, small):
    """Three deliveries, the star before them and after each, loaded one by one."""
    files = jobs.read_table(spark, small, "feed_file")
    days = sorted({row[0] for row in files.select("delivered_on").distinct().collect()})[:3]
    lines = in_delivery_order(delivered_lines(files.where(files.delivered_on.isin(days))))
    accepted = load.accepted_lines(cut_lineage(clean_sales(lines)))
    stars = [{name: jobs.read_table(spark, small, name) for name in S.STAR_TABLES}]
    for day in days:
        stars.append(one_load(accepted.where(F.col(backlog.DELIVERY) == day), stars[-1]))
    return days, accepted, stars


def test_one_merge_equals_one_load_per_delivery(loaded):
    _, accepted, stars = loaded
    after = backlog.load_backlog(accepted, stars[0])
    for name in S.STAR_TABLES:
        assert rows(after[name]) == rows(stars[-1][name]), name
    again = backlog.load_backlog(accepted, stars[-1])
    assert rows(again["star_fact"]) == rows(stars[-1]["star_fact"])


def test_project_units_equal_states_after_each_load(loaded):
    days, accepted, stars = loaded
    facts = [{r.fato_id: (r.Projeto, r.QTY) for r in star["star_fact"].collect()} for star in stars]
    wanted = {}
    for day, was, now in zip(days, facts[:-1], facts[1:], strict=True):
        found = defaultdict(lambda: [0, 0, 0, 0])
        for project, _ in was.values():
            found[project]
        for fato_id, (project, qty) in now.items():
            found[project][0] += qty
            if fato_id not in was:
                found[project][1] += qty
            elif was[fato_id][0] != project:
                found[project][2] += qty
                found[was[fato_id][0]][3] += was[fato_id][1]
        wanted |= {(day, project): tuple(sums) for project, sums in found.items()}
    got = backlog.project_units_by_delivery(accepted, stars[0]["star_fact"], days).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == wanted and len(got) == len(wanted)


def test_withdrawn_delivery_leaves_no_trace(loaded):
    days, accepted, stars = loaded
    kept, archived = backlog.withdraw_delivery(accepted, stars[0]["star_fact"], stars[-1], days[1])
    without = backlog.load_backlog(accepted.where(F.col(backlog.DELIVERY) != days[1]), stars[0])["star_fact"]
    natural = ["chave_negocio", "QTY", "Invoice_Number", "Projeto"]  # ids and keys stay as loaded
    assert rows(kept.select(*natural)) == rows(without.select(*natural))
    ids = rows(kept.select("fato_id")) + rows(archived.select("fato_id"))
    assert ids == rows(stars[-1]["star_fact"].select("fato_id")) and archived.count()
    unchanged, none = backlog.withdraw_delivery(accepted, stars[0]["star_fact"], stars[-1], days[0].replace(year=1999))
    assert rows(unchanged) == rows(stars[-1]["star_fact"]) and not none.count()


def test_reseller_history_equals_replay(loaded):
    days, accepted, stars = loaded
    stored = sorted(stars[0]["star_reseller"].collect(), key=lambda r: -r.drevenda_key)
    versions = {r.cnpj_revenda: [(None, r.tier2_partner_name, r.estado, r.cidade)] for r in stored}
    lines = sorted(accepted.where("cnpj_revenda IS NOT NULL").collect(), key=lambda r: (r.src_file, r.line_no))
    seen = set()
    for r in lines:
        day, now = r.src_file.delivered_on, (r.Tier2_PartnerName, r.Tier2_PartnerState, r.Tier2_PartnerCity)
        if (day, r.cnpj_revenda) not in seen:
            seen.add((day, r.cnpj_revenda))
            known = versions.setdefault(r.cnpj_revenda, [])
            if not known or known[-1][1:] != now:
                known.append((day, *now))
    wanted = Counter((code, at, v[0], known[at][0] if at < len(known) else None, *v[1:])
                     for code, known in versions.items() for at, v in enumerate(known, 1))
    assert rows(backlog.reseller_history(accepted, stars[0]["star_reseller"])) == wanted
