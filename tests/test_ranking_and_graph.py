"""Whole-table ranking helpers and graph algorithms against brute force on small built input."""

import collections
import itertools
import random

from pyspark.sql import functions as F

from mercato.functions.ranking import dense_index, running_total_desc
from mercato.operators import graph
from mercato.session import stored


def test_running_total_keeps_ties_together(spark):
    values = [5, 3, 3, 9, 1, 3, 9, 0, 7, 2] * 3
    df = spark.createDataFrame([(f"k{i}", v) for i, v in enumerate(values)], "k string, v int")
    got = {r.k: r.cumulative for r in running_total_desc(df, "v", partitions=4).collect()}
    for i, v in enumerate(values):
        assert got[f"k{i}"] == sum(x for x in values if x >= v)


def test_dense_index_is_a_total_order(spark):
    rows = [(f"id{i:03d}", (i * 7) % 5) for i in range(50)]
    df = spark.createDataFrame(rows, "id string, f int")
    got = {r["id"]: r["index"] for r in dense_index(df, [F.desc("f"), F.asc("id")], partitions=3).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {r[0]: i for i, r in enumerate(expected)}


def _pagerank_brute(vertices, edges, iterations=20, d=0.85):
    out = collections.Counter(s for s, _ in edges)
    rank = {v: 1.0 for v in vertices}
    for _ in range(iterations):
        incoming = collections.defaultdict(float)
        for s, t in edges:
            incoming[t] += rank[s] / out[s]
        rank = {v: (1 - d) + d * incoming[v] for v in vertices}
    return rank


def _bfs(adj, a, b):
    dist = {a: 0}
    q = collections.deque([a])
    while q:
        x = q.popleft()
        if x == b:
            return dist[x]
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    return None


def test_size_estimates_do_not_grow_in_loops(spark):
    state = spark.range(10)
    for _ in range(4):
        state = stored(state.join(state.select("id"), "id").join(state.select("id"), "id"))
    size = state._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert state.count() == 10 and int(str(size)) < 1_000_000


def test_copurchase_threshold_search_matches_brute_force(spark):
    import random
    from mercato.operators.graph import PurchaseGraph, copurchase_recommendations
    import mercato.operators.graph as graph_ops
    rnd = random.Random(7)
    # Made-up purchases: one very popular product and a few busy customers.
    edges = []
    for i in range(60):
        c = f"c{i:02d}"
        for k in range(rnd.choice([1, 1, 2, 3, 6])):
            p = "p00" if rnd.random() < 0.5 else f"p{rnd.randrange(1, 25):02d}"
            edges.append((c, p, f"o{i}-{k}"))
    products = sorted({p for _, p, _ in edges})
    w = collections.Counter((c, p) for c, p, _ in edges)
    by_c = collections.defaultdict(dict)
    for (c, p), x in w.items():
        by_c[c][p] = x
    expected = set()
    for c, basket in by_c.items():
        scores = collections.Counter()
        for c2, basket2 in by_c.items():
            if c2 == c:
                continue
            overlap = sum(x * basket2.get(p, 0) for p, x in basket.items())
            for r, y in basket2.items():
                if r not in basket and overlap * y > 0:
                    scores[r] += overlap * y
        for r, sc in sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:3]:
            expected.add((c, r, sc))
    g = PurchaseGraph(
        spark.createDataFrame([(c,) for c in by_c], "customer_id string").selectExpr(
            "customer_id", "'x' AS city", "'X' AS state"),
        spark.createDataFrame([(p, "cat") for p in products], "product_id string, category string"),
        spark.createDataFrame([(c, p, o, None, None) for c, p, o in edges],
                              "customer_id string, product_id string, order_id string, "
                              "price decimal(18,2), freight_value decimal(18,2)"))
    original = graph_ops._threshold_top_n

    def shallow(members, ranked, bought, n, start):
        return original(members, ranked, bought, n, start=1)

    def run():
        return {(r.customer_id, r.product_id, r.score) for r in copurchase_recommendations(g, 3).collect()}

    heavy = graph_ops.HEAVY_BASKET
    graph_ops._threshold_top_n = shallow
    try:
        results = {"pairs of all baskets": run()}
        graph_ops.HEAVY_BASKET = 2
        results["heavy baskets as lists"] = run()
    finally:
        graph_ops._threshold_top_n = original
        graph_ops.HEAVY_BASKET = heavy
    for name, got in results.items():
        assert got == expected, name


def test_pruned_pair_search_matches_direct_count(spark):
    import mercato.operators.graph as graph_ops
    rows = [(f"c{i % 17}", f"p{(i * i) % 23}", 1 + i % 3) for i in range(200)]
    weights = (spark.createDataFrame(rows, "customer_id string, product_id string, w int")
               .groupBy("customer_id", "product_id").agg(F.sum("w").alias("w")))
    baskets = collections.defaultdict(dict)
    for row in weights.collect():
        baskets[row.customer_id][row.product_id] = row.w
    scores = collections.Counter()
    for basket in baskets.values():
        for a, b in itertools.combinations(sorted(basket), 2):
            scores[a, b] += basket[a] * basket[b]
    best = sorted((-score, *pair) for pair, score in scores.items())[:5]
    found = [(-r.score, r.item_1, r.item_2) for r in graph_ops.top_cooccurring_pairs(weights, 5).collect()]
    assert found == best


def test_pairs_with_a_product_everybody_buys_and_a_customer_who_buys_everything(spark):
    import mercato.operators.graph as graph_ops
    # Made-up baskets: all 60 customers buy p00, the first one buys all 80 products.
    baskets = {f"c{i:02}": {"p00", f"p{1 + i % 7:02}", f"p{1 + i % 5:02}"} for i in range(60)}
    baskets["c00"] = {f"p{i:02}" for i in range(80)}
    rows = [(c, p) for c, basket in baskets.items() for p in sorted(basket)]
    common = collections.Counter(pair for basket in baskets.values() for pair in itertools.combinations(sorted(basket), 2))
    members = spark.createDataFrame(rows, "customer_id string, product_id string")
    found = (graph_ops.top_overlap_pairs(members, "product_id", "customer_id", 8, floor=5)
             .orderBy(F.desc("common"), "set_1", "set_2").limit(8).collect())
    assert [(-r.common, r.set_1, r.set_2) for r in found] == sorted((-n, *pair) for pair, n in common.items())[:8]


def test_similar_customers_with_a_product_everyone_buys(spark):
    import random
    from mercato.operators.graph import similar_customers
    rnd = random.Random(3)
    # Made-up orders: every customer buys p-hot, plus a few other products.
    orders, lines = [], []
    baskets = {}
    for i in range(40):
        c = f"c{i:02d}"
        basket = {"p-hot"} | {f"p{rnd.randrange(12):02d}" for _ in range(rnd.choice([0, 1, 2, 4, 7]))}
        baskets[c] = basket
        for k, p in enumerate(sorted(basket)):
            orders.append((f"o{i}-{k}", c))
            lines.append((f"o{i}-{k}", p))
    pairs = sorted(((len(baskets[a] & baskets[b]), a, b) for a in baskets for b in baskets if a != b),
                   key=lambda t: (-t[0], t[1], t[2]))[:10]
    got = similar_customers(spark.createDataFrame(orders, "order_id string, customer_id string"),
                            spark.createDataFrame(lines, "order_id string, product_id string"), 10).collect()
    assert [(r.common_products, r.customer_1, r.customer_2) for r in got] == pairs


def test_list_search_settles_ties_without_reading_on(spark, monkeypatch):
    rounds = []
    keep = graph._checkpointed
    monkeypatch.setattr(graph, "_checkpointed", lambda rows: rounds.append(1) or keep(rows))
    members = spark.createDataFrame([("c", "p:a", 1)], "customer_id string, list_id string, w long")
    ranked = spark.createDataFrame([("p:a", f"r{i:03}", 1, i + 1) for i in range(200)],
                                   "list_id string, rec string, m long, _rk int")
    bought = spark.createDataFrame([("c", "a")], "customer_id string, rec string")
    found = graph._threshold_top_n(members, ranked, bought, 2, 4).collect()
    assert sorted(tuple(row) for row in found) == [("c", "r000", 1), ("c", "r001", 1)]
    assert len(rounds) == 3  # one round keeps three tables
