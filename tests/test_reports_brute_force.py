"""Reports without SQL, checked against brute-force versions computed in plain Python."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from lendmart.operators.identity import connected_components
from lendmart.plans import customers, ledger, monitoring, portfolio
from tests.conftest import data_dir


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(80)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)]
    # A long chain, the slowest case for label propagation.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    edges = [(u, v) for u, v in edges if u != v]
    # A hub node linked to many others, so low thresholds exercise the hot-key path.
    edges += [("h000", f"n{i:03d}") for i in range(0, 80, 3)]
    frame = spark.createDataFrame(edges, "u string, v string")
    got = {r["node"]: r["component"] for r in connected_components(frame).collect()}
    want = _union_find(edges)
    roots = {}
    for node, root in want.items():
        roots.setdefault(root, []).append(node)
    assert got == {n: min(members) for members in roots.values() for n in members}


def test_ssn_clusters_against_brute_force(spark):
    folder = data_dir("odd")
    rows = customers.clean_attributes(spark, folder).where("SSN is not null and Customer_ID is not null").collect()
    pairs = {(r["Customer_ID"], r["SSN"]) for r in rows}
    by_ssn = defaultdict(set)
    for c, s in pairs:
        by_ssn[s].add(c)
    edges = [(min(cs), c) for cs in by_ssn.values() for c in cs if c != min(cs)]
    comp = _union_find(edges)
    members = defaultdict(set)
    for c, root in comp.items():
        members[root].add(c)
    want = {}
    for root, cs in members.items():
        ssns = {s for c, s in pairs if c in cs}
        for c in cs:
            want[c] = (min(cs), len(cs), len(ssns))
    clusters = customers.ssn_identity_clusters(spark, folder)
    got = {r["Customer_ID"]: (r["cluster_id"], r["cluster_size"], r["ssn_count"]) for r in clusters.collect()}
    assert got == {c: v for c, v in want.items() if v[1] >= 2}


def _psi(base, cur, bins=10):
    base = sorted(base)
    n = len(base)
    cuts = [base[math.ceil(k * n / bins) - 1] for k in range(1, bins)]

    def shares(values):
        counts = Counter(sum(v > c for c in cuts) for v in values)
        return [(counts[b] / len(values)) or 0.0001 for b in range(bins)]

    a, b = shares(cur), shares(base)
    return sum((x - y) * math.log(x / y) for x, y in zip(a, b))


def test_psi_matches_brute_force(spark):
    rng = random.Random(5)
    jan, feb, mar = dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1)
    rows = [(jan, float(rng.randint(0, 30)), rng.choice([None, 1.0, 2.0])) for _ in range(200)]
    rows += [(feb, float(rng.randint(5, 40)), rng.choice([None, 1.0, 3.0])) for _ in range(150)]
    rows += [(mar, None, 2.0) for _ in range(5)]
    df = spark.createDataFrame(rows, "snapshot_date date, x double, y double")
    got = {(r["snapshot_date"], r["column_name"]): r["psi"] for r in monitoring.drift_psi(df, ["x", "y"], jan).collect()}
    for col, idx in (("x", 1), ("y", 2)):
        base = [r[idx] for r in rows if r[0] == jan and r[idx] is not None]
        cur = [r[idx] for r in rows if r[0] == feb and r[idx] is not None]
        assert got[(feb, col)] == pytest.approx(_psi(base, cur), rel=1e-9)
    assert (mar, "x") not in got and got[(mar, "y")] == pytest.approx(_psi([r[2] for r in rows if r[0] == jan and r[2] is not None], [2.0] * 5))


def _rank_ok(values, q, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol * n for r in ranks)


def test_approx_dpd_quantiles_within_rank_error(spark):
    folder = data_dir()
    dpd = defaultdict(list)
    for r in ledger.loan_delinquency(spark, folder).where("dpd > 0").collect():
        dpd[r["snapshot_date"]].append(r["dpd"])
    for r in portfolio.approx_dpd_quantiles(spark, folder).collect():
        values = dpd[r["snapshot_date"]]
        assert r["delinquent"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, q, r[name]), (r, q)


def test_summary_stats_and_null_profile_against_store(spark):
    folder = data_dir("sf0.001")
    store = customers.feature_store_plan(spark, folder).toPandas()
    stats = {(r["snapshot_date"], r["column_name"]): r for r in monitoring.feature_summary_stats(spark, folder).collect()}
    nulls = {(r["snapshot_date"], r["column_name"]): r for r in monitoring.feature_null_profile(spark, folder).collect()}
    for (month, col), r in list(stats.items())[::37]:
        values = store.loc[store.snapshot_date == month, col].dropna().astype(float)
        assert r["non_null"] == len(values)
        if len(values):
            assert r["mean"] == pytest.approx(values.mean()) and r["max"] == pytest.approx(values.max())
    for (month, col), r in list(nulls.items())[::41]:
        part = store.loc[store.snapshot_date == month, col]
        assert r["rows"] == len(part) and r["nulls"] == int(part.isna().sum())


def test_approx_feature_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.001")
    store = customers.feature_store_plan(spark, folder).toPandas()
    got = monitoring.approx_feature_quantiles(spark, folder).collect()
    assert got
    for r in got[::13]:
        values = store.loc[store.snapshot_date == r["snapshot_date"], r["column_name"]].dropna().astype(float).tolist()
        assert r["non_null"] == len(values)
        for q, name in zip(monitoring.QUANTILES, monitoring.QUANTILE_NAMES):
            if values:
                assert _rank_ok(values, q, r[name]), (r["column_name"], q)
            else:
                assert r[name] is None


def test_hot_key_join_keeps_every_row(spark):
    from lendmart.operators.skew import join_one_per_key

    rows = spark.createDataFrame([("hot", i) for i in range(50)] + [("cold", 1), ("none", 2), (None, 3)], "k string, v int")
    per_key = spark.createDataFrame([("hot", "H"), ("cold", "C")], "k string, tag string")
    for salts in (1, 3, 8):
        got = sorted(map(tuple, join_one_per_key(rows, per_key, "k", salts=salts).select("k", "v", "tag").collect()))
        assert got == sorted([("hot", i, "H") for i in range(50)] + [("cold", 1, "C")])


def test_hot_key_join_with_a_wide_side_gives_the_same_rows(spark):
    from lendmart.operators.skew import join_one_per_key

    rows = spark.createDataFrame([("hot", i) for i in range(50)] + [("cold", 1), ("none", 2), (None, 3)], "k string, v int")
    per_key = spark.createDataFrame([("hot", "H"), ("cold", "C"), *((f"other {i}", "-") for i in range(100))], "k string, tag string")
    for how in ("inner", "left"):
        plain, wide = (join_one_per_key(rows, per_key, "k", how=how, wide=w).select("k", "v", "tag") for w in (False, True))
        assert sorted(map(str, wide.collect())) == sorted(map(str, plain.collect()))
