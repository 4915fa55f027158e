"""Graph, session and quantile operators against brute-force versions on small built data."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from wiplake.operators.bom import active_lines, exploded, simple_paths, strongly_connected
from wiplake.operators.current import latest_per_key
from wiplake.operators.quantiles import lower_quantiles
from wiplake.operators.sessions import gap_sessions, previous_times
from wiplake.session import configure

STRUCTURE = (
    "component_sequence_id bigint, assembly_item_id bigint, component_item_id bigint, "
    "component_quantity double, disable_date string"
)
# Bill lines made up for the test: two levels, parallel lines, a cycle 4-5-6, a self loop on 9,
# a disabled line and a line without quantity.
LINES = [
    (1, 1, 2, 2.0, None), (2, 1, 3, 1.0, None), (3, 2, 3, 3.0, None), (4, 2, 3, 0.5, None),
    (5, 3, 4, 2.0, None), (6, 4, 5, 1.0, None), (7, 5, 6, 1.0, None), (8, 6, 4, 4.0, None),
    (9, 9, 9, 1.0, None), (10, 1, 7, 1.0, "2023-01-01"), (11, 7, 8, None, None), (5, 3, 4, 2.0, None),
]


def _brute_paths(lines):
    edges = [(a, c, q) for (_, a, c, q, d) in {l[0]: l for l in lines}.values() if d is None and q is not None]
    out = []

    def walk(root, path, qty):
        for a, c, q in edges:
            if a == path[-1] and c not in path:
                out.append((root, c, len(path), qty * q))
                walk(root, path + [c], qty * q)

    for root in sorted({a for a, _, _ in edges}):
        walk(root, [root], 1.0)
    return out


def test_simple_paths_match_brute_force(spark):
    configure(spark)
    df = spark.createDataFrame(LINES, STRUCTURE)
    got = {}
    for r in simple_paths(active_lines(df)).collect():
        key = (r["root_item_id"], r["component_item_id"])
        lvl, qty = got.get(key, (math.inf, 0.0))
        got[key] = (min(lvl, r["level"]), qty + r["qty"])
    want = {}
    for root, c, lvl, qty in _brute_paths(LINES):
        old = want.get((root, c), (math.inf, 0.0))
        want[(root, c)] = (min(old[0], lvl), old[1] + qty)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1])


def _brute_scc(edges):
    nodes = {x for e in edges for x in e}
    reach = {n: {n} for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            new = reach[b] - reach[a]
            if new:
                reach[a] |= new
                changed = True
    out = {}
    for n in nodes:
        group = {m for m in nodes if m in reach[n] and n in reach[m]}
        if len(group) > 1 or (n, n) in edges:
            out[n] = (min(group), len(group))
    return out


def test_strongly_connected_matches_brute_force(spark):
    configure(spark)
    rng = random.Random(3)
    lines = [(i, rng.randint(1, 30), rng.randint(1, 30), 1.0, None) for i in range(60)]
    lines += [(100, 40, 41, 1.0, None), (101, 41, 40, 1.0, "2020-01-01")]
    df = spark.createDataFrame(lines, STRUCTURE)
    got = {r["item_id"]: (r["cycle_id"], r["cycle_size"]) for r in strongly_connected(df).collect()}
    edges = {(a, c) for (_, a, c, _, d) in lines if d is None}
    assert got == _brute_scc(edges)


def test_gap_sessions_match_brute_force(spark):
    configure(spark)
    rng = random.Random(5)
    base = dt.datetime(2024, 1, 1, 22)
    rows = [(rng.randint(1, 3), base + dt.timedelta(minutes=rng.randint(0, 3000))) for _ in range(300)]
    rows += [(1, base), (1, base)]
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz")
    got = sorted(tuple(r) for r in gap_sessions(df, "k", "t", 2 * 3_600_000_000).collect())
    want = []
    for k, grp in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        times = [t for _, t in grp]
        start, prev, n = times[0], times[0], 0
        for t in times:
            if t - prev > dt.timedelta(hours=2):
                want.append((k, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        want.append((k, start, prev, n))
    assert got == sorted(want)


def test_previous_times_match_brute_force(spark):
    configure(spark)
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1, 20)
    # Times spread over several midnights, with repeated instants and a NULL time.
    rows = [(rng.randint(1, 3), base + dt.timedelta(minutes=rng.randint(0, 4000))) for _ in range(200)]
    rows += [(2, base), (2, base), (3, None)]
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz")
    got = sorted((r["k"], r["t"], r["_n"], r["_prev"]) for r in previous_times(df, "k", "t").collect())
    want = []
    for k, grp in itertools.groupby(sorted(r for r in rows if r[1] is not None), key=lambda r: r[0]):
        counts = {}
        for _, t in grp:
            counts[t] = counts.get(t, 0) + 1
        prev = None
        for t in sorted(counts):
            want.append((k, t, counts[t], prev))
            prev = t
    assert got == want


@pytest.mark.parametrize("q", [0.5, 0.9, 0.1, 1.0])
def test_lower_quantiles_match_definition(spark, q):
    configure(spark)
    rng = random.Random(9)
    rows = [(g, float(rng.randint(0, 40))) for g in range(4) for _ in range(rng.randint(1, 70))]
    rows += [(9, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r["q"] for r in lower_quantiles(df, ["g"], "v", {"q": q}).collect()}
    want = {}
    for g in {g for g, v in rows if v is not None}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        want[g] = min(v for v in vals if sum(x <= v for x in vals) >= q * len(vals))
    assert got == want



def _lower_quantile(vals, q):
    vals = sorted(vals)
    return min(v for v in vals if sum(x <= v for x in vals) >= q * len(vals))


@pytest.mark.parametrize("accuracy", [1, 100, 10_000])
def test_lower_quantiles_with_a_hot_group(spark, accuracy):
    configure(spark)
    rng = random.Random(21)
    # Group 0 holds most rows with nearly distinct values; group 1 is small with ties; group 2 one row.
    rows = [(0, rng.random() * 1000.0) for _ in range(6000)]
    rows += [(0, 500.0)] * 300 + [(1, float(rng.randint(0, 5))) for _ in range(40)] + [(2, 7.0), (2, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    qs = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "top": 1.0}
    got = {r["g"]: tuple(r[n] for n in qs) for r in lower_quantiles(df, ["g"], "v", qs, accuracy).collect()}
    want = {}
    for g in {g for g, v in rows if v is not None}:
        vals = [v for gg, v in rows if gg == g and v is not None]
        want[g] = tuple(_lower_quantile(vals, q) for q in qs.values())
    assert got == want


def test_latest_per_key_keeps_newest(spark):
    configure(spark)
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(1, t, "a"), (1, t + dt.timedelta(1), "b"), (1, t + dt.timedelta(1), "b"), (2, t, "c")],
        "id bigint, last_update_date timestamp_ntz, v string",
    )
    assert sorted((r["id"], r["v"]) for r in latest_per_key(df, ["id"]).collect()) == [(1, "b"), (2, "c")]

def test_bills_with_many_paths_finish(spark):
    # Each level uses two sub-assemblies that both use the next level: 2**25 paths to the last item.
    rows = [(a, b) for level in range(25) for a, b in ((3 * level, 3 * level + 1), (3 * level, 3 * level + 2), (3 * level + 1, 3 * level + 3), (3 * level + 2, 3 * level + 3))]
    # A cycle on the way multiplies the paths through it.
    rows += [(75, 76), (76, 77), (77, 75), (76, 78), (77, 78)]
    lines = spark.createDataFrame([(a, b, 1.0) for a, b in rows], "assembly_item_id bigint, component_item_id bigint, component_quantity double")
    got = {x.component_item_id: x for x in exploded(lines).where("root_item_id = 0").collect()}
    assert (got[75].qty, got[75].min_level, got[75].max_level) == (2**25, 50, 50)
    assert (got[78].qty, got[78].min_level, got[78].max_level) == (2**26, 52, 53)
    assert len(got) == 78
