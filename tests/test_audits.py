"""Customer value per person, against sums made from the facts one by one."""

from collections import defaultdict

import pytest

from kontor.plans import audits, invoice, reports, sketches


@pytest.mark.parametrize("which", ["small", "odd"])
def test_value_by_person(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    cluster = {r.NUMMER: r.cluster_id for r in sketches.customer_duplicate_clusters(spark, data_dir).collect()}
    rows = defaultdict(list)
    for r in invoice.invoice_facts(spark, data_dir).where("NUMMER is not null").collect():
        rows[cluster.get(r.NUMMER, r.NUMMER)].append(r)
    want = {
        person: (len({r.NUMMER for r in rs}), len({(r.land, r.RECHNUNG) for r in rs if r.RECHNUNG is not None}),
                 min(r.AUF_ANLAGE for r in rs), max(r.AUF_ANLAGE for r in rs),
                 sum(r.PREIS * abs(r.MENGE) for r in rs if None not in (r.PREIS, r.MENGE)))
        for person, rs in rows.items()}
    got = {r[0]: (r[1], r[2], str(r[3]), str(r[4]), r[5]) for r in audits.customer_value_by_cluster(spark, data_dir).collect()}
    assert got == want
    total = reports.customer_invoice_summary(spark, data_dir).agg({"value": "sum"}).first()[0]
    assert sum(v[4] for v in got.values()) == total
