"""Shopping reports against plain counts over the row-at-a-time model."""

from collections import Counter, defaultdict
from itertools import combinations

import model
import pytest
from dimkeeper.plans import shopping

FOLDERS = pytest.mark.parametrize("which", ["sf0001", "odd"])


@FOLDERS
def test_products_bought_together(spark, request, which):
    folder = request.getfixturevalue(which)
    images = {}
    for e in filter(model.admitted, model.envelopes(folder)):
        if e.table_name == "order_detail" and e.data.get("id") is not None:
            images[e.data["id"]] = {} if e.type == "delete" else e.data
    baskets = defaultdict(set)
    for line in images.values():
        if None not in (line.get("order_id"), line.get("sku_id")):
            baskets[line["order_id"]].add(line["sku_id"])
    sold = Counter(sku for basket in baskets.values() for sku in basket)
    pairs = Counter(p for basket in baskets.values() for p in combinations(sorted(basket, key=str.encode), 2))
    want = {(a, b, n, sold[a], sold[b]): n * len(baskets) / (sold[a] * sold[b]) for (a, b), n in pairs.items()}
    got = shopping.bought_together(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r)[:5]: r.lift for r in got} == pytest.approx(want)


def test_pairs_of_made_up_baskets(spark):
    rows = [("1", "b"), ("1", "a"), ("1", "a"), ("2", "a"), ("3", "a"), ("3", "b"), ("3", "c"), (None, "a"), ("4", None)]
    got = shopping.product_pairs(spark.createDataFrame(rows, "order_id string, sku_id string")).collect()
    assert set(map(tuple, got)) == {("a", "b", 2, 3, 2, 1.0), ("a", "c", 1, 3, 1, 1.0), ("b", "c", 1, 2, 1, 1.5)}


@FOLDERS
def test_funnel_from_cart_to_payment(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = defaultdict(list)
    for e in filter(model.admitted, model.envelopes(folder)):
        if e.type == "insert":
            rows[e.table_name].append((e.seq, e.data))
    first, buyers, paid, shoppers = {}, defaultdict(set), defaultdict(list), defaultdict(lambda: (set(), set(), set()))
    for seq, cart in rows["cart_info"]:
        if None not in (cart.get("sku_id"), cart.get("user_id")):
            first.setdefault((cart["sku_id"], cart["user_id"]), seq)
            shoppers[cart["sku_id"]][0].add(cart["user_id"])
    for _, order in rows["order_info"]:
        buyers[order.get("id")].add(order.get("user_id"))
    for seq, payment in rows["payment_info"]:
        paid[payment.get("order_id")].append(seq)
    for seq, line in rows["order_detail"]:
        sku, order = line.get("sku_id"), line.get("order_id")
        for user in buyers[order] if None not in (sku, order) else ():
            if first.get((sku, user), seq) < seq:
                shoppers[sku][1].add(user)
                if any(p > seq for p in paid[order]):
                    shoppers[sku][2].add(user)
    got = shopping.sku_purchase_funnel(spark, folder).collect()
    assert len(got) == len(shoppers) and set(map(tuple, got)) == {(sku, *map(len, steps)) for sku, steps in shoppers.items()}
