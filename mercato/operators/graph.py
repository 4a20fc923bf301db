"""The purchase graph and its analytics, as joins and aggregations over edge tables.

The graph is a pair of tables: vertices (one table per label) and edges.
``w(c, p)`` is the number of PURCHASED edges (one per order) from customer c to
product p.  Pair analytics first aggregate edges to weights and then join
weights, never raw edges, so parallel edges cost one row.  Iterative
algorithms (PageRank, breadth-first search, Louvain) loop over joins and cut
their lineage with reliable checkpoints every few rounds.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import MONEY, money


# A basket of more distinct products enters co-purchase scores as one list of its own, not as all of its pairs.
HEAVY_BASKET = 1000


class PurchaseGraph(NamedTuple):
    customers: DataFrame  # customer_id, city, state
    products: DataFrame   # product_id, category
    edges: DataFrame      # customer_id, product_id, order_id, price, freight_value


def build_purchase_graph(orders: DataFrame, items: DataFrame, customers: DataFrame,
                         products: DataFrame) -> PurchaseGraph:
    """Customer and Product vertices and one PURCHASED edge per (customer, product, order).

    An edge carries the price and freight of its last line (highest item
    number) and exists only when both end vertices do.
    """
    cust = customers.select("customer_id", F.col("customer_city").alias("city"),
                            F.col("customer_state").alias("state"))
    prod = products.select("product_id",
                           F.coalesce("product_category_name", F.lit("unknown")).alias("category"))
    lines = (orders.select("order_id", "customer_id")
             .join(items.select("order_id", "order_item_id", "product_id", "price", "freight_value"),
                   "order_id"))
    edges = (lines.groupBy("customer_id", "product_id", "order_id")
             .agg(F.max_by(F.struct("price", "freight_value"), F.col("order_item_id")).alias("_last"))
             .select("customer_id", "product_id", "order_id",
                     F.coalesce(money("_last.price"), F.lit(0).cast(MONEY)).alias("price"),
                     F.coalesce(money("_last.freight_value"), F.lit(0).cast(MONEY)).alias("freight_value"))
             .join(cust.select("customer_id"), "customer_id", "left_semi")
             .join(prod.select("product_id"), "product_id", "left_semi")
             .select("customer_id", "product_id", "order_id", "price", "freight_value"))
    return PurchaseGraph(cust, prod, edges)


def purchase_weights(edges: DataFrame) -> DataFrame:
    """w(c, p): PURCHASED edges per (customer, product)."""
    return edges.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("w"))


def graph_stats(g: PurchaseGraph) -> DataFrame:
    c = g.customers.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("Customer").alias("name"), F.lit("vertex").alias("kind"), "count")
    p = g.products.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("Product").alias("name"), F.lit("vertex").alias("kind"), "count")
    e = g.edges.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("PURCHASED").alias("name"), F.lit("edge").alias("kind"), "count")
    return c.unionByName(p).unionByName(e)


def purchase_triplets(g: PurchaseGraph, n: int = 50) -> DataFrame:
    """The first ``n`` edges by key with both end vertices' properties.

    Every edge has both ends, so the top ``n`` edges are taken before joining.
    """
    first = g.edges.orderBy("customer_id", "product_id", "order_id").limit(n)
    return (first.join(g.customers, "customer_id").join(g.products, "product_id")
            .select("customer_id", F.col("city").alias("customer_city"),
                    F.col("state").alias("customer_state"), "order_id", "price", "freight_value",
                    "product_id", "category")
            .orderBy("customer_id", "product_id", "order_id"))


def top_buyers(g: PurchaseGraph, n: int = 20) -> DataFrame:
    """Customers with the most edges, with city, state and summed edge price."""
    per = (g.edges.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("purchases"), money(F.sum("price")).alias("total_spent"))
           .orderBy(F.desc("purchases"), "customer_id").limit(n))
    return (per.join(g.customers, "customer_id")
            .select("customer_id", "city", "state", "purchases", "total_spent")
            .orderBy(F.desc("purchases"), "customer_id"))


def customer_purchase_status(g: PurchaseGraph, ids: DataFrame) -> DataFrame:
    """For each looked-up id: 'unknown', 'no_purchase' or 'purchased', and its edge count."""
    counts = g.edges.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    known = g.customers.select("customer_id", F.lit(True).alias("_known"))
    return (ids.join(known, "customer_id", "left").join(counts, "customer_id", "left")
            .select("customer_id",
                    F.when(F.col("_known").isNull(), "unknown")
                    .when(F.col("_n").isNull(), "no_purchase").otherwise("purchased").alias("status"),
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("purchases")))


def co_buyers(g: PurchaseGraph, n: int = 20) -> DataFrame:
    """First ``n`` paths c1 -> p <- c2 (c1 <> c2) by (c1, c2, p), one row per pair of edges.

    Only the ``n`` smallest customers that have any path can start one of the
    first ``n`` paths, so paths are enumerated from those customers alone.
    """
    shared = (g.edges.groupBy("product_id").agg(F.countDistinct("customer_id").alias("_buyers"))
              .filter(F.col("_buyers") >= 2).select("product_id"))
    starters = (g.edges.join(shared, "product_id", "left_semi").select("customer_id").distinct()
                .orderBy("customer_id").limit(n))
    e1 = g.edges.join(starters, "customer_id", "left_semi").select(
        F.col("customer_id").alias("customer_1"), "product_id")
    e2 = g.edges.select(F.col("customer_id").alias("customer_2"), "product_id")
    return (e1.join(e2, "product_id").filter(F.col("customer_1") != F.col("customer_2"))
            .select("customer_1", "customer_2", "product_id")
            .orderBy("customer_1", "customer_2", "product_id").limit(n))


def product_cooccurrence(weights: DataFrame, group: str = "customer_id", item: str = "product_id",
                         weight: str = "w", ordered: bool = True) -> DataFrame:
    """Sum over groups of w(g, i) * w(g, j) for items i <> j bought in the same group.

    ``ordered`` gives both (i, j) and (j, i); otherwise only i < j.
    """
    a = weights.select(group, F.col(item).alias("item_1"), F.col(weight).alias("w1"))
    b = weights.select(group, F.col(item).alias("item_2"), F.col(weight).alias("w2"))
    cond = F.col("item_1") != F.col("item_2") if ordered else F.col("item_1") < F.col("item_2")
    return (a.join(b, group).filter(cond)
            .groupBy("item_1", "item_2").agg(F.sum(F.col("w1") * F.col("w2")).alias("score")))


def top_cooccurring_pairs(weights: DataFrame, n: int, min_score: int = 1,
                          group: str = "customer_id", item: str = "product_id",
                          weight: str = "w") -> DataFrame:
    """The ``n`` best pairs i < j by score = sum over groups of w(g, i) * w(g, j), exactly.

    Pairs are only formed among items that can still reach the top ``n``:
    score(i, j) <= U(i) = sum over g of w(g, i) * max_j w(g, j), and the
    ``n``-th best score is at least T, the ``n``-th best among pairs of the
    ``2n`` items of largest U (those pairs exist).  Items with U < T are
    dropped before the pair join, so a very large basket only pairs the few
    items that matter.  Ties at the cut are kept and ordered by item ids.
    """
    weights = _checkpointed(weights)
    group_max = weights.groupBy(group).agg(F.max(weight).alias("_gmax"))
    bound = (weights.join(group_max, group)
             .groupBy(item).agg(F.sum(F.col(weight) * F.col("_gmax")).alias("_u")))
    seed_items = bound.orderBy(F.desc("_u"), item).limit(2 * n).select(item)
    seed = (product_cooccurrence(weights.join(seed_items, item, "left_semi"), group, item, weight,
                                 ordered=False)
            .filter(F.col("score") >= min_score)
            .orderBy(F.desc("score")).limit(n)
            .agg(F.min("score").alias("_t"), F.count(F.lit(1)).alias("_k")).first())
    threshold = min_score
    if seed is not None and seed["_k"] >= n and seed["_t"] is not None:
        threshold = max(min_score, int(seed["_t"]))
    kept = bound.filter(F.col("_u") >= threshold).select(item)
    return (product_cooccurrence(weights.join(kept, item, "left_semi"), group, item, weight,
                                 ordered=False)
            .filter(F.col("score") >= threshold)
            .orderBy(F.desc("score"), "item_1", "item_2").limit(n))


def basket_by_customer(g: PurchaseGraph, n: int = 20) -> DataFrame:
    """Product pairs p1 < p2 by summed w(c,p1)*w(c,p2), with both categories."""
    pairs = top_cooccurring_pairs(purchase_weights(g.edges), n, min_score=1)
    cat = g.products
    return (pairs.join(cat.select(F.col("product_id").alias("item_1"), F.col("category").alias("category_1")), "item_1")
            .join(cat.select(F.col("product_id").alias("item_2"), F.col("category").alias("category_2")), "item_2")
            .select(F.col("item_1").alias("product_1"), F.col("item_2").alias("product_2"),
                    "category_1", "category_2", F.col("score").cast("bigint").alias("frequency"))
            .orderBy(F.desc("frequency"), "product_1", "product_2"))


def order_product_pairs(items: DataFrame) -> DataFrame:
    """Ordered product pairs (p1 <> p2) with the number of orders holding both.

    Pairs are formed within an order; an order's lines are few, so the pairs
    per order stay small even for a hot product.
    """
    basket = items.select("order_id", "product_id").distinct().withColumn("w", F.lit(1))
    return (product_cooccurrence(basket, group="order_id", ordered=True)
            .select(F.col("item_1").alias("product_1"), F.col("item_2").alias("product_2"),
                    F.col("score").cast("bigint").alias("co_purchase_count")))


def basket_by_order(items: DataFrame, n: int = 20) -> DataFrame:
    return (order_product_pairs(items)
            .select("product_1", "product_2", F.col("co_purchase_count").alias("frequency"))
            .orderBy(F.desc("frequency"), "product_1", "product_2").limit(n))


def bought_together(items: DataFrame, min_count: int = 1) -> DataFrame:
    """Bought-together edges with orders holding both and confidence given the first."""
    support = (items.select("order_id", "product_id").distinct()
               .groupBy("product_id").agg(F.count(F.lit(1)).alias("_support")))
    return (order_product_pairs(items).filter(F.col("co_purchase_count") >= min_count)
            .join(support.withColumnRenamed("product_id", "product_1"), "product_1")
            .select("product_1", "product_2", "co_purchase_count",
                    (F.col("co_purchase_count") / F.col("_support")).alias("confidence")))


def product_similarity(g: PurchaseGraph, min_common: int = 5, n: int = 20) -> DataFrame:
    """Product pairs p < p2 with more than ``min_common`` distinct common customers.

    Exact without pairing every product of a customer with a huge basket: a
    lower bound for the n-th best count (at least ``min_common + 1``) limits
    the search to pairs reaching it, which :func:`overlap_pairs_at_least`
    finds by prefix filtering over each product's customers.
    """
    cp = _checkpointed(g.edges.select("customer_id", "product_id").distinct())
    pairs = (top_overlap_pairs(cp, "product_id", "customer_id", n, floor=min_common + 1)
             .orderBy(F.desc("common"), "set_1", "set_2").limit(n))
    cat = g.products
    return (pairs.join(cat.select(F.col("product_id").alias("set_1"), F.col("category").alias("category_1")), "set_1")
            .join(cat.select(F.col("product_id").alias("set_2"), F.col("category").alias("category_2")), "set_2")
            .select(F.col("set_1").alias("product_1"), F.col("set_2").alias("product_2"),
                    "category_1", "category_2", F.col("common").cast("bigint").alias("common_customers"))
            .orderBy(F.desc("common_customers"), "product_1", "product_2"))


def overlap_lower_bound(members: DataFrame, set_col: str, elem_col: str, n: int,
                        floor: int = 1) -> int:
    """A lower bound for the n-th largest overlap between two sets (at least ``floor``).

    The overlaps among the ``4n`` largest sets are real pairs, so their n-th
    best is a valid bound; the computation touches only those sets.
    """
    width = members.groupBy(set_col).agg(F.count(F.lit(1)).alias("_d"))
    wide = width.orderBy(F.desc("_d"), set_col).limit(4 * n).select(set_col)
    seed = members.join(wide, set_col, "left_semi")
    a = seed.select(F.col(set_col).alias("_s1"), elem_col)
    b = seed.select(F.col(set_col).alias("_s2"), elem_col)
    row = (a.join(b, elem_col).filter(F.col("_s1") < F.col("_s2"))
           .groupBy("_s1", "_s2").agg(F.count(F.lit(1)).alias("_c"))
           .orderBy(F.desc("_c")).limit(n)
           .agg(F.min("_c").alias("_t"), F.count(F.lit(1)).alias("_k")).first())
    if row is not None and row["_k"] >= n and row["_t"]:
        return max(floor, int(row["_t"]))
    return floor


def overlap_pairs_at_least(members: DataFrame, set_col: str, elem_col: str,
                           threshold: int) -> DataFrame:
    """All set pairs s1 < s2 sharing at least ``threshold`` elements, with the count.

    Exact prefix filtering: order each set's elements from least to most
    common; two sets sharing ``threshold`` elements must share one among each
    set's first |S| - threshold + 1, so candidate pairs come from those
    prefixes only (a very common element is never in a prefix once the
    threshold is 2 or more) and are then counted exactly.  Sets smaller than
    the threshold are dropped first.
    """
    width = members.groupBy(set_col).agg(F.count(F.lit(1)).alias("_d"))
    popularity = members.groupBy(elem_col).agg(F.count(F.lit(1)).alias("_pop"))
    eligible = (members.join(width.filter(F.col("_d") >= threshold), set_col)
                .join(popularity, elem_col))
    rarest_first = Window.partitionBy(set_col).orderBy("_pop", elem_col)
    prefix = (eligible.withColumn("_pos", F.row_number().over(rarest_first))
              .filter(F.col("_pos") <= F.col("_d") - threshold + 1)
              .select(set_col, elem_col))
    a = prefix.select(F.col(set_col).alias("set_1"), elem_col)
    b = prefix.select(F.col(set_col).alias("set_2"), elem_col)
    candidates = (a.join(b, elem_col).filter(F.col("set_1") < F.col("set_2"))
                  .select("set_1", "set_2").distinct())
    side_1 = members.select(F.col(set_col).alias("set_1"), elem_col)
    side_2 = members.select(F.col(set_col).alias("set_2"), elem_col)
    return (candidates.join(side_1, "set_1").join(side_2, ["set_2", elem_col])
            .groupBy("set_1", "set_2").agg(F.count(F.lit(1)).alias("common"))
            .filter(F.col("common") >= threshold))


def top_overlap_pairs(members: DataFrame, set_col: str, elem_col: str, n: int,
                      floor: int = 1) -> DataFrame:
    """Set pairs s1 < s2 sharing at least ``floor`` elements, enough to hold the top ``n``.

    A lower bound T for the n-th best count (from the largest sets) limits
    the search to pairs reaching T, which prefix filtering finds.
    """
    return overlap_pairs_at_least(members, set_col, elem_col,
                                  overlap_lower_bound(members, set_col, elem_col, n, floor))


def similar_customers(orders: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """Ordered customer pairs by distinct products bought in common.

    Exact without pairing every buyer of a popular product: a lower bound for
    the n-th best count limits the search to pairs reaching it, which
    :func:`overlap_pairs_at_least` finds by prefix filtering.  Pairs are found
    once with c1 < c2 and mirrored.
    """
    cp = _checkpointed(
        orders.select("order_id", "customer_id").join(items.select("order_id", "product_id"), "order_id")
        .select("customer_id", "product_id").distinct())
    counted = top_overlap_pairs(cp, "customer_id", "product_id", n)
    both = (counted.select(F.col("set_1").alias("customer_1"), F.col("set_2").alias("customer_2"),
                           F.col("common").alias("common_products"))
            .unionByName(counted.select(F.col("set_2").alias("customer_1"),
                                        F.col("set_1").alias("customer_2"),
                                        F.col("common").alias("common_products"))))
    return both.orderBy(F.desc("common_products"), "customer_1", "customer_2").limit(n)


def _checkpointed(df: DataFrame) -> DataFrame:
    from mercato.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _threshold_top_n(members: DataFrame, ranked: DataFrame, bought: DataFrame,
                     n: int, start: int) -> DataFrame:
    """Exact top ``n`` of sum over lists of weight * list value, per customer.

    ``members`` holds (customer_id, list_id, w); ``ranked`` holds every list's
    (list_id, rec, m, _rk) with ``_rk`` the rank of ``rec`` in its list.  Each
    list is read only to depth L: candidates are the items within the first L
    of any of the customer's lists, and their scores are summed exactly.  An
    item outside every first L scores at most sum of w * (the list's value at
    rank L+1).  It reaches that bound only if it is in every list that goes on,
    nowhere before the item at rank L+1, so its id is not below any of theirs.
    A customer is done when its n-th best candidate comes before any such item
    (or the bound is 0); the rest go round again with L four times larger.
    """
    values = ranked.select("list_id", "rec", "m")
    pending = members.select("customer_id").distinct()
    parts: list[DataFrame] = []
    depth = start
    while True:
        b = members.join(pending, "customer_id", "left_semi")
        cand = (b.join(ranked.filter(F.col("_rk") <= depth).select("list_id", "rec"), "list_id")
                .select("customer_id", "rec").distinct()
                .join(bought, ["customer_id", "rec"], "left_anti"))
        exact = (cand.join(b, "customer_id").join(values, ["list_id", "rec"])
                 .groupBy("customer_id", "rec").agg(F.sum(F.col("w") * F.col("m")).alias("score")))
        per_customer = Window.partitionBy("customer_id").orderBy(F.desc("score"), "rec")
        top = _checkpointed(exact.withColumn("_r", F.row_number().over(per_customer))
                            .filter(F.col("_r") <= n))
        nxt = ranked.filter(F.col("_rk") == depth + 1).select("list_id", F.col("m").alias("_next"), F.col("rec").alias("_at"))
        bound = (b.join(nxt, "list_id", "left")
                 .groupBy("customer_id")
                 .agg(F.sum(F.col("w") * F.coalesce("_next", F.lit(0))).alias("_bound"), F.max("_at").alias("_at")))
        last = (top.groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("_k"), F.max(F.struct((-F.col("score")).alias("_loss"), "rec")).alias("_last"))
                .select("customer_id", "_k", (-F.col("_last._loss")).alias("_s"), F.col("_last.rec").alias("_rec")))
        before = (F.col("_s") > F.col("_bound")) | ((F.col("_s") == F.col("_bound")) & (F.col("_rec") < F.col("_at")))
        done = _checkpointed(
            bound.join(last, "customer_id", "left")
            .filter((F.col("_bound") == 0) | ((F.col("_k") >= n) & before))
            .select("customer_id"))
        parts.append(top.join(done, "customer_id", "left_semi")
                     .select("customer_id", F.col("rec").alias("product_id"), "score"))
        pending = _checkpointed(pending.join(done, "customer_id", "left_anti"))
        if pending.isEmpty():
            break
        depth *= 4
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def copurchase_recommendations(g: PurchaseGraph, n: int = 10) -> DataFrame:
    """For every customer, the ``n`` unbought products most bought by its co-buyers.

    score(c, r) = sum over p, c2 <> c of w(c,p) w(c2,p) w(c2,r) for r not bought
    by c.  Since w(c, r) = 0 for such r, this is a weighted sum of ranked lists:
    for each product p the customer bought, the row M(p, .) of the co-occurrence
    table M(p, r) = sum over ordinary customers c2 of w(c2,p) w(c2,r), weighted
    by w(c, p); and for each heavy customer h (a basket of more than
    ``HEAVY_BASKET`` products), h's own purchase vector w(h, .), weighted by the
    overlap sum over p of w(c,p) w(h,p).  Heavy baskets never enter M, so a
    customer holding a large share of all rows adds one list instead of the
    square of its basket.  A customer with a single list takes that list's top
    directly; for the others an exact threshold search reads each list only as
    deep as needed.
    """
    # The weights feed every branch below; materialise them once.
    w = _checkpointed(purchase_weights(g.edges))
    breadth = w.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_k"))
    with_k = _checkpointed(w.join(breadth, "customer_id"))
    light = with_k.filter(F.col("_k") <= HEAVY_BASKET)
    heavy = with_k.filter(F.col("_k") > HEAVY_BASKET).select(
        F.col("customer_id").alias("heavy_id"), "product_id", F.col("w").alias("hw"))
    pid = F.concat(F.lit("p:"), F.col("item_1"))
    lists = (product_cooccurrence(light.select("customer_id", "product_id", "w"), ordered=True)
             .select(pid.alias("list_id"), F.col("item_2").alias("rec"), F.col("score").alias("m"))
             .unionByName(heavy.select(F.concat(F.lit("h:"), "heavy_id").alias("list_id"),
                                       F.col("product_id").alias("rec"), F.col("hw").alias("m"))))
    overlap = (w.join(heavy, "product_id").filter(F.col("customer_id") != F.col("heavy_id"))
               .groupBy("customer_id", "heavy_id").agg(F.sum(F.col("w") * F.col("hw")).alias("w"))
               .select("customer_id", F.concat(F.lit("h:"), "heavy_id").alias("list_id"), "w"))
    members = (w.select("customer_id", F.concat(F.lit("p:"), "product_id").alias("list_id"), "w")
               .unionByName(overlap))
    count = members.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_lists"))
    with_count = members.join(count, "customer_id")
    single = with_count.filter(F.col("_lists") == 1).select("customer_id", "list_id", "w")
    multi = with_count.filter(F.col("_lists") > 1).select("customer_id", "list_id", "w")
    bought = w.select("customer_id", F.col("product_id").alias("rec"))
    per_list = Window.partitionBy("list_id").orderBy(F.desc("m"), "rec")
    ranked = _checkpointed(lists.withColumn("_rk", F.row_number().over(per_list)))
    top_lists = ranked.filter(F.col("_rk") <= n)
    multi_recs = _threshold_top_n(multi, ranked, bought, n, start=4 * n)
    # A single list never holds the customer's own product: M has no diagonal and
    # a heavy customer's own list is left out, so its top needs no exclusion.
    single_recs = (single.join(top_lists, "list_id")
                   .select("customer_id", F.col("rec").alias("product_id"),
                           (F.col("w") * F.col("m")).alias("score")))
    return (single_recs.unionByName(multi_recs).filter(F.col("score") > 0)
            .join(g.products, "product_id")
            .select("customer_id", "product_id", "category", F.col("score").cast("bigint").alias("score")))


def seller_links(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """SELLS links: distinct (seller, product) of cleaned lines whose seller is known."""
    return (items.select("seller_id", "product_id").distinct()
            .join(sellers.select("seller_id"), "seller_id", "left_semi"))


def seller_paths(g: PurchaseGraph, sells: DataFrame, n: int = 10) -> DataFrame:
    """Per customer, the first ``n`` paths customer -> product -> seller of that product.

    Paths are ordered by product, seller and order, so only a product's ``n``
    smallest sellers can appear among any customer's first ``n`` paths;
    sellers are cut to those before the join, which bounds the expansion at
    ``n`` rows per edge however many sellers a popular product has.
    """
    per_product = Window.partitionBy("product_id").orderBy("seller_id")
    first_sellers = (sells.withColumn("_s", F.row_number().over(per_product))
                     .filter(F.col("_s") <= n).drop("_s"))
    paths = g.edges.select("customer_id", "order_id", "product_id").join(first_sellers, "product_id")
    per_customer = Window.partitionBy("customer_id").orderBy("product_id", "seller_id", "order_id")
    return (paths.withColumn("_r", F.row_number().over(per_customer)).filter(F.col("_r") <= n)
            .select("customer_id", "order_id", "product_id", "seller_id",
                    F.array("customer_id", "product_id", "seller_id").alias("path")))


def project_graph(g: PurchaseGraph) -> tuple[DataFrame, DataFrame]:
    """Customer-product subgraph with labelled ids and PURCHASED edges in both directions."""
    vertices = (g.customers.select(F.concat(F.lit("Customer:"), "customer_id").alias("id"),
                                   F.lit("Customer").alias("label"))
                .unionByName(g.products.select(F.concat(F.lit("Product:"), "product_id").alias("id"),
                                               F.lit("Product").alias("label"))))
    fwd = g.edges.select(F.concat(F.lit("Customer:"), "customer_id").alias("src"),
                         F.concat(F.lit("Product:"), "product_id").alias("dst"), "order_id")
    back = fwd.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "order_id")
    return vertices, fwd.unionByName(back)
