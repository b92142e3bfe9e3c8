"""Graph jobs and approximate reports against plain-Python computations on
the records of a test table folder."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque

import pytest

from rookery.plans import reports
from tests import brute
from tests.conftest import table_dir

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def recs():
    return brute.records(table_dir(FOLDER) + "/pgn_chunks.parquet")


def players(recs):
    return sorted({r[c] for r in recs for c in ("white", "black") if r[c] is not None})


def in_scope(cls, scope):
    if cls is None:
        return False
    if scope == "ALL_GAMES":
        return cls in brute.STANDARD
    return cls.startswith(scope)


def edges(recs, scope="ALL_GAMES"):
    out = []
    for r in recs:
        if (r["result"] in ("1-0", "0-1") and r["white"] is not None and r["black"] is not None
                and in_scope(brute.event_class(r["event_tag"]), scope)):
            w, l = (r["white"], r["black"]) if r["result"] == "1-0" else (r["black"], r["white"])
            out.append((w, l))
    return out


def pagerank(vs, es, k=None, tol=1e-15, personal=None):
    out = Counter(s for s, _ in es)
    x = {v: (1.0 if personal is None else float(v == personal)) for v in vs}
    rounds = 0
    while True:
        nxt = {v: (0.15 if personal is None else 0.15 * (v == personal)) for v in vs}
        for s, d in es:
            nxt[d] += 0.85 * x[s] / out[s]
        rounds += 1
        delta = max(abs(nxt[v] - x[v]) for v in vs)
        x = nxt
        if (k is not None and rounds == k) or (k is None and delta < tol):
            break
    total = sum(x.values())
    scale = (len(vs) if personal is None else 1.0) / total
    return {v: x[v] * scale for v in vs}


def test_components(spark, recs):
    parent = {p: p for p in players(recs)}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    for s, d in edges(recs):
        parent[find(s)] = find(d)
    groups = defaultdict(set)
    for p in parent:
        groups[find(p)].add(p)
    got = {r["name"]: r for r in reports.player_components(spark, table_dir(FOLDER)).collect()}
    ids = {r["name"]: r["id"] for r in got.values()}
    for members in groups.values():
        smallest = min(ids[m] for m in members)
        for m in members:
            assert got[m]["component"] == smallest
            assert got[m]["size"] == len(members)
    assert len(got) == len(parent)


def test_strongly_connected(spark, recs):
    vs = players(recs)
    adj = defaultdict(set)
    for s, d in edges(recs):
        adj[s].add(d)
    index, low, stack, on, comps, counter = {}, {}, [], set(), [], [0]

    def visit(v):
        work = [(v, iter(adj[v]))]
        index[v] = low[v] = counter[0]
        counter[0] += 1
        stack.append(v)
        on.add(v)
        while work:
            node, it = work[-1]
            nxt = next(it, None)
            if nxt is None:
                work.pop()
                if work:
                    low[work[-1][0]] = min(low[work[-1][0]], low[node])
                if low[node] == index[node]:
                    comp = set()
                    while True:
                        x = stack.pop()
                        on.discard(x)
                        comp.add(x)
                        if x == node:
                            break
                    comps.append(comp)
            elif nxt not in index:
                index[nxt] = low[nxt] = counter[0]
                counter[0] += 1
                stack.append(nxt)
                on.add(nxt)
                work.append((nxt, iter(adj[nxt])))
            elif nxt in on:
                low[node] = min(low[node], index[nxt])
    for v in vs:
        if v not in index:
            visit(v)
    got = {r["name"]: r for r in reports.strongly_connected_players(spark, table_dir(FOLDER)).collect()}
    assert len(got) == len(vs)
    for comp in comps:
        smallest = min(got[m]["id"] for m in comp)
        assert {got[m]["component"] for m in comp} == {smallest}
        assert {got[m]["size"] for m in comp} == {len(comp)}


def test_distance(spark, recs):
    adj = defaultdict(set)
    for s, d in edges(recs):
        adj[s].add(d)
    src = reports.FOCUS_PLAYER
    want = {}
    if src in players(recs):
        want[src] = 0
        q = deque([src])
        while q:
            v = q.popleft()
            for n in adj[v]:
                if n not in want:
                    want[n] = want[v] + 1
                    q.append(n)
    got = {r["name"]: r["hops"] for r in reports.distance_from_player(spark, table_dir(FOLDER)).collect()}
    assert got == want


def test_triangles(spark, recs):
    nb = defaultdict(set)
    for s, d in edges(recs):
        if s != d:
            nb[s].add(d)
            nb[d].add(s)
    tri = Counter()
    for a in nb:
        for b in nb[a]:
            if b > a:
                for c in nb[a] & nb[b]:
                    if c > b:
                        tri[a] += 1
                        tri[b] += 1
                        tri[c] += 1
    got = {r["name"]: (r["triangles"], r["neighbours"])
           for r in reports.triangle_count(spark, table_dir(FOLDER)).collect()}
    assert got == {p: (tri[p], len(nb[p])) for p in players(recs)}


def test_graph_summary(spark, recs):
    got = {r["scope"]: r for r in reports.graph_summary(spark, table_dir(FOLDER)).collect()}
    vs = players(recs)
    games_rows = len(brute.games_rows(recs))
    for scope in ("ALL_GAMES", "Classical", "Bullet", "Blitz", "Rapid"):
        es = edges(recs, scope)
        outs, ins = {s for s, _ in es}, {d for _, d in es}
        row = got[scope]
        assert (row["records"], row["games_rows"], row["vertices"]) == (len(recs), games_rows, len(vs))
        assert row["edges"] == len(es)
        assert row["distinct_pairs"] == len(set(es))
        assert row["self_loops"] == sum(1 for s, d in es if s == d)
        assert row["sinks"] == len(ins - outs)
        assert row["isolated"] == len(set(vs) - outs - ins)


def test_converged_pagerank(spark, recs):
    vs, es = players(recs), edges(recs)
    inner = pagerank(vs, es)
    outer = pagerank(vs, [(d, s) for s, d in es])
    rows = reports.pagerank_converged(spark, table_dir(FOLDER)).collect()
    assert len(rows) == len(vs)
    for r in rows:
        assert r["innerPRgraph"] == pytest.approx(inner[r["name"]], rel=1e-6)
        assert r["outerPRgraph"] == pytest.approx(outer[r["name"]], rel=1e-6)


def test_personalized_pagerank(spark, recs):
    vs, es = players(recs), edges(recs)
    want = pagerank(vs, es, personal=reports.FOCUS_PLAYER) if reports.FOCUS_PLAYER in vs else {}
    got = {r["name"]: r["score"] for r in reports.personalized_pagerank(spark, table_dir(FOLDER)).collect()}
    assert set(got) == {v for v, x in want.items() if x > 0}
    for v, x in got.items():
        assert x == pytest.approx(want[v], rel=1e-6)


def test_ranking_by_month(spark, recs):
    got = {(r["archive"], r["name"]): r for r in
           reports.player_ranking_by_month(spark, table_dir(FOLDER)).collect()}
    for archive in {r["archive"] for r in recs}:
        mine = [r for r in recs if r["archive"] == archive]
        vs, es = players(mine), edges(mine)
        inner, outer = pagerank(vs, es, k=5), pagerank(vs, [(d, s) for s, d in es], k=5)
        for v in vs:
            assert got[(archive, v)]["innerPRgraph"] == pytest.approx(inner[v], rel=1e-9)
            assert got[(archive, v)]["outerPRgraph"] == pytest.approx(outer[v], rel=1e-9)
    assert len(got) == sum(len(players([r for r in recs if r["archive"] == a]))
                           for a in {r["archive"] for r in recs})


def test_approximate_reports_within_bounds(spark, recs):
    folder = table_dir(FOLDER)
    exact = {r["archive"]: r["players"] for r in reports.monthly_active_players(spark, folder).collect()}
    for r in reports.approx_monthly_active_players(spark, folder).collect():
        assert abs(r["players_estimate"] - exact[r["archive"]]) <= 0.05 * exact[r["archive"]]
    games = brute.games_rows(recs)
    slots = Counter(n for g in games for n in (g[1], g[2]))
    t = 2 * len(games)
    got = {r["name"]: r["games_estimate"] for r in reports.approx_most_active_players(spark, folder).collect()}
    assert {n for n, c in slots.items() if c >= 0.01 * t} <= set(got)
    assert all(slots[n] >= 0.009 * t and abs(c - slots[n]) <= 0.001 * t for n, c in got.items())
    ratings = defaultdict(list)
    for g in games:
        for x in (g[4], g[5]):
            if x.isascii() and x.isdigit():
                ratings[g[0]].append(int(x))
    for r in reports.approx_rating_quantiles(spark, folder).collect():
        xs = sorted(ratings[r["Event"]])
        n = len(xs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in xs
            lo, hi = xs.index(v), n - 1 - xs[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def test_result_prediction_quality(spark, recs):
    rows = {r["ordinal"]: r["white_score"] for r in
            reports.result_prediction(spark, table_dir(FOLDER)).collect()}
    by_ord = {}
    for r in recs:
        cls = brute.event_class(r["event_tag"])
        if all(r[c] is not None for c in brute.COLS) and cls in brute.STANDARD:
            by_ord[r["ordinal"]] = r
    label = {o: {"W": 1.0, "B": 0.0}.get(brute.winner(r["result"]), 0.5) for o, r in by_ord.items()}
    train = [label[o] for o, r in by_ord.items() if r["utc_date"] < "2020.10.01"]
    test = [o for o, r in by_ord.items() if r["utc_date"] >= "2020.10.01"]
    assert set(rows) == set(test)
    mean = sum(train) / len(train)
    mse = sum((rows[o] - label[o]) ** 2 for o in test) / len(test)
    base = sum((mean - label[o]) ** 2 for o in test) / len(test)
    assert all(0.0 <= rows[o] <= 1.0 for o in test)
    assert mse <= 0.97 * base
    pos = [rows[o] for o in test if label[o] == 1.0]
    neg = [rows[o] for o in test if label[o] == 0.0]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc >= 0.6
    assert not math.isnan(mse)


def test_label_propagation(spark, recs):
    vs = players(recs)
    ids = {r["name"]: r["id"] for r in reports.player_id_table(spark, table_dir(FOLDER)).collect()}
    weight = Counter()
    for s, d in edges(recs):
        if s != d:
            weight[(ids[s], ids[d])] += 1
            weight[(ids[d], ids[s])] += 1
    label = {ids[v]: ids[v] for v in vs}
    for _ in range(5):
        votes = defaultdict(Counter)
        for (s, d), w in weight.items():
            votes[d][label[s]] += w
        label = {v: (min(votes[v].items(), key=lambda kv: (-kv[1], kv[0]))[0] if votes[v] else label[v])
                 for v in label}
    got = {r["name"]: r for r in reports.player_communities(spark, table_dir(FOLDER)).collect()}
    sizes = Counter(label.values())
    assert {n: (r["community"], r["size"]) for n, r in got.items()} == \
        {v: (label[ids[v]], sizes[label[ids[v]]]) for v in vs}


def test_elo_replay(spark, recs):
    games = brute.games_rows(recs)
    periods = defaultdict(list)
    for g in games:
        date = g[9]
        if len(date) == 10 and date[4] == "." and date[7] == "." and date.replace(".", "").isdigit():
            if g[1] != g[2]:
                periods[date[:7]].append(g)
    rating, history = {}, {}
    for p in sorted(periods):
        change, played = Counter(), Counter()
        for g in periods[p]:
            w, b = g[1], g[2]
            s = {"W": 1.0, "B": 0.0}.get(g[3], 0.5)
            rw, rb = rating.get(w, 1500.0), rating.get(b, 1500.0)
            e = 1.0 / (1.0 + 10 ** ((rb - rw) / 400.0))
            change[w] += 32.0 * (s - e)
            change[b] += 32.0 * (e - s)
            played[w] += 1
            played[b] += 1
        for n in played:
            rating[n] = rating.get(n, 1500.0) + change[n] / (1 + played[n] * 32.0 * math.log(10) / 800)
            history[(n, p)] = (played[n], rating[n])
    got = {(r["name"], r["period"].strftime("%Y.%m")): (r["games"], r["rating"])
           for r in reports.elo_rating_replay(spark, table_dir(FOLDER)).collect()}
    assert set(got) == set(history)
    for k, (n, x) in history.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(x, rel=1e-9)


def test_core_numbers_match_peeling(spark, recs):
    near = defaultdict(set)
    for a, b in edges(recs):
        if a != b:
            near[a].add(b)
            near[b].add(a)
    want, left, k = {p: 0 for p in players(recs)}, {v: set(n) for v, n in near.items()}, 0
    while left:
        k = max(k, min(map(len, left.values())))
        for v in [v for v, n in left.items() if len(n) <= k]:
            want[v] = k
            for u in left.pop(v):
                if u in left:
                    left[u].discard(v)
    got = {r["name"]: r["core_number"] for r in reports.player_core_number(spark, table_dir(FOLDER)).collect()}
    assert got == want and max(want.values()) > 2


def test_the_win_graph_parses_only_the_tags_it_needs(spark, monkeypatch):
    parsed, read = [], reports.game_records

    def noted(chunks, **options):
        records = read(chunks, **options)
        parsed.append(set(records.columns) - {"archive", "seq", "piece", "landed_at"})
        return records

    monkeypatch.setattr(reports, "game_records", noted)
    names, edges = reports._graph(spark, table_dir("sf0.001"))
    assert not names.isEmpty() and not edges.isEmpty()
    assert parsed == [{"event_tag", "white", "black", "result"}]
