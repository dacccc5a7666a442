import math
import os
import re
import unicodedata
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from kontor.plans import sketches
from tests.oracle import sql_rows

WS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def _rows(data_dir, table):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "sf0.001" else odd_dir


def test_near_duplicates_against_all_pairs(spark, data_dir):
    first = {}
    for r in _rows(data_dir, "articles"):
        if r["NUMMER"] is None:
            continue
        key = r["NUMMER"].strip(WS)
        if key and (key not in first or r["rec_no"] < first[key][0]):
            first[key] = (r["rec_no"], r["BEZEICHNG"])
    sets = {}
    for art, (_rec, text) in first.items():
        if text:
            toks = {t for t in re.split(r"[^\w]|_", text.lower()) if t}
            if toks:
                sets[art] = toks
    want = {}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = j
    got = {(r.art_a, r.art_b): r.similarity for r in sketches.near_duplicate_articles(spark, data_dir).collect()}
    assert all(abs(got[p] - want[p]) < 1e-9 for p in got if p in want)
    assert set(got) <= set(want), "pairs below the threshold must not appear"
    assert len(set(got) & set(want)) >= 0.95 * len(want)


def test_clusters_against_union_find(spark, data_dir):
    rows = [r for r in _rows(data_dir, "customer_extracts")
            if str(r["extract_day"]) == "2024-12-31" and r["NUMMER"] is not None]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        keys = []
        email = (r["EMAIL"] or "").strip(WS).lower()
        if email:
            keys.append("e:" + email)
        if r["NAME"] is not None and r["PLZ"] is not None:
            name = re.sub(r"\s+", " ", unicodedata.normalize("NFC", r["NAME"]).casefold())
            keys.append("n:" + name + "|" + r["PLZ"])
        find(r["NUMMER"])
        for k in keys:
            if k in owner:
                parent[find(r["NUMMER"])] = find(owner[k])
            else:
                owner[k] = r["NUMMER"]
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() if len(g) > 1 for n in g}
    got = {r.NUMMER: (r.cluster_id, r.cluster_size) for r in sketches.customer_duplicate_clusters(spark, data_dir).collect()}
    assert got == want


def test_distinct_customers_within_five_percent(spark, data_dir):
    from kontor.plans.invoice import PREPARED_HEADERS_SQL

    exact, _ = sql_rows(data_dir, "SELECT land, substr(AUF_ANLAGE, 1, 7), count(DISTINCT NUMMER) FROM ("
                        + PREPARED_HEADERS_SQL + ") WHERE NUMMER IS NOT NULL GROUP BY 1, 2")
    got = {(r.land, r.month): r.customers for r in sketches.approx_distinct_customers(spark, data_dir).collect()}
    assert set(got) == {(a, b) for a, b, _ in exact}
    for land, month, n in exact:
        assert abs(got[(land, month)] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, data_dir):
    values = {}
    for r in _rows(data_dir, "invoice_lines"):
        if r["PREIS"] is not None and r["MENGE"] is not None:
            values.setdefault(r["land"], []).append(float(r["PREIS"]) * abs(r["MENGE"]))
    got = {r.land: (r.p50, r.p90, r.p99) for r in sketches.approx_line_value_quantiles(spark, data_dir).collect()}
    for land, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, est in zip((0.5, 0.9, 0.99), got[land]):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - est) < 1e-6]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1
