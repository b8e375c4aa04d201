"""Product records, prices, recommendations and buying habits."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tests.conftest import assert_rows_match, duck_rows
from tillroll.operators import periods, products, recommend, visits
from tillroll.plans import products as jobs
from tillroll.sources.tables import read_table

CASES = [
    (jobs.category_price_index_job, products.CATEGORY_PRICE_INDEX_SQL),
    (jobs.product_catalog_job, products.PRODUCT_CATALOG_SQL),
    (jobs.last_known_prices_job, products.LAST_KNOWN_PRICES_SQL),
    (jobs.days_to_next_purchase_job, visits.DAYS_TO_NEXT_PURCHASE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_rows_match(job(spark, tables_dir).collect(), duck_rows(tables_dir, sql), ordered=False)


def invented_purchases(spark, users=400, seed=1):
    """Users who mostly buy from two of eight categories of their own."""
    draw = random.Random(seed)
    rows = []
    for user in range(users):
        liked = draw.sample(range(8), 2)
        for _ in range(draw.randint(1, 12)):
            category = draw.choice(liked) if draw.random() < 0.9 else draw.randrange(8)
            product = int(draw.paretovariate(0.7)) % 60
            month = draw.randint(1, 6)
            rows.append((f"u{user}", f"b{category}-{product}", f"c{category}", f"2021-{month:02d}-05 10:00:00"))
    items = spark.createDataFrame([(str(i), b, c) for i, (_, b, c, _) in enumerate(rows)], "rewards_receipt_id string, barcode string, category string")
    receipts = spark.createDataFrame([(str(i), u, d) for i, (u, _, _, d) in enumerate(rows)], "receipt_id string, user_id string, day string")
    return items, receipts.selectExpr("receipt_id", "user_id", "cast(day as timestamp_ntz) as receipt_purchase_date")


def test_recommendations_are_the_best_of_all_products(spark):
    items, receipts = invented_purchases(spark)
    bought = recommend.user_products(items, receipts)
    rows = bought.collect()
    owned, of_user, buyers, category = defaultdict(set), Counter(), Counter(), {}
    for r in rows:
        owned[r.user_id].add(r.barcode)
        of_user[r.user_id, r.category] += 1
        buyers[r.barcode] += 1
        category[r.barcode] = r.category
    sizes = Counter(r.category for r in rows)
    strength = 5.0
    expected = set()
    for user, own in owned.items():
        def score(barcode):
            c = category[barcode]
            share = sizes[c] / len(rows)
            return buyers[barcode] / len(owned) * (of_user[user, c] + strength * share) / (len(own) + strength) / share
        best = sorted((b for b in buyers if b not in own), key=lambda b: (-round(score(b), 12), b))[:10]
        expected |= {(user, rank, round(score(b), 9)) for rank, b in enumerate(best, 1)}
    found = recommend.recommend_products(bought, strength=strength).collect()
    assert {(r.user_id, r["rank"], round(r.score, 9)) for r in found} == expected
    assert not any(r.barcode in owned[r.user_id] for r in found)


def test_own_preferences_find_more_than_the_simple_list(spark):
    hits = {r["method"]: r["n_hits"] for r in recommend.recommendation_hits(*invented_purchases(spark, 1500, 2)).collect()}
    assert hits["personal"] > 1.3 * hits["popular"] > 100


def test_recommendations_where_few_products_exist(spark):
    rows = [("a", "x", "", None, None), ("b", "x", "", None, None), ("b", "y", "k", None, None)]
    bought = spark.createDataFrame(rows, "user_id string, barcode string, category string, first timestamp_ntz, last timestamp_ntz")
    assert {tuple(r)[:3] for r in recommend.recommend_products(bought).collect()} == {("a", 1, "y")}
    assert recommend.recommend_products(bought.limit(0)).collect() == []


def test_category_orders_match_a_search_user_by_user(spark, odd_dir):
    tables = [read_table(spark, odd_dir, name) for name in ("receipt_items", "receipts")]
    days = defaultdict(lambda: defaultdict(set))
    dates = defaultdict(list)
    for r in tables[1].select("receipt_id", "user_id", "receipt_purchase_date").collect():
        if None not in tuple(r) and 2019 <= r[2].year and r[2].isoformat() < "2021-07":
            dates[r[0]].append((r[1], r[2].date()))
    for key, category in tables[0].select("rewards_receipt_id", "category").collect():
        for user, day in dates.get(key, []):
            if category and category.strip(" "):
                days[user][day].add(category.strip(" ").lower())
    least, expected, level = 0.2 * len(days), {}, [()]
    labels = sorted({c for visits_ in days.values() for found in visits_.values() for c in found})

    def follows(user, order):
        left = list(order)
        for day in sorted(days[user]):
            if left and left[0] in days[user][day]:
                left.pop(0)
        return not left

    while level:
        candidates = [(*order, c) for order, c in itertools.product(level, labels)
                      if not order or (*order[1:], c) in expected]
        counts = {order: sum(follows(user, order) for user in days) for order in candidates}
        level = [order for order, n in counts.items() if n >= least and n]
        expected |= {order: counts[order] for order in level}
    found = visits.usual_category_order(*tables).collect()
    assert {tuple(r.categories): r.n_users for r in found} == expected
    assert all(r.length == len(r.categories) and abs(r.support - r.n_users / len(days)) < 1e-12 for r in found)
    assert visits.usual_category_order(tables[0].limit(0), tables[1]).collect() == []


def test_many_categories_bought_on_one_day_are_not_combined(spark):
    # Each user buys 40 categories on one day, which have 2**40 subsets, and one more on the next.
    names = [f"c{n:02}" for n in range(40)]
    receipts = spark.createDataFrame([(f"{user}{day}", user, datetime(2020, 5, day)) for user in "ab" for day in (1, 2)],
                                     "receipt_id string, user_id string, receipt_purchase_date timestamp_ntz")
    items = spark.createDataFrame([(f"{user}1", name) for user in "ab" for name in names] + [("a2", "later"), ("b2", "later")],
                                  "rewards_receipt_id string, category string")
    found = {tuple(r.categories): r.n_users for r in visits.usual_category_order(items, receipts).collect()}
    assert found == {order: 2 for name in names for order in ((name,), (name, "later"))} | {("later",): 2}


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_estimates_of_every_span_are_within_bounds(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = [(str(r.d)[:7], r.user_id, r.receipt_total) for r in read_table(spark, tables_dir, "receipts").selectExpr(
        "receipt_purchase_date d", "user_id", "receipt_total").collect()
        if r.d and "2019" <= str(r.d) < "2021-07" and r.user_id is not None and r.receipt_total is not None and r.receipt_total == r.receipt_total]
    found = jobs.estimates_for_any_period_job(spark, tables_dir).collect()
    assert len({(r.first_month, r.last_month) for r in found}) == len(found) == 465
    errors = []
    for r in found:
        inside = [row for row in rows if str(r.first_month)[:7] <= row[0] <= str(r.last_month)[:7]]
        users, totals = len({row[1] for row in inside}), [row[2] for row in inside]
        assert r.n_receipts == len(inside) and abs(r.approx_users - users) <= max(2, 0.1 * users)
        errors.append(abs(r.approx_users - users) / max(users, 1))
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            below, equal = sum(t < value for t in totals), totals.count(value)
            assert equal and below <= (q + 0.02) * len(totals) and below + equal >= (q - 0.02) * len(totals)
    assert sum(errors) / len(errors) <= 0.05


def test_estimates_without_receipts(spark):
    none = spark.createDataFrame([], "user_id string, receipt_purchase_date timestamp_ntz, receipt_total double")
    found = periods.estimates_for_spans(periods.daily_summaries(none)).collect()
    assert len(found) == 465 and {tuple(r)[2:] for r in found} == {(0, 0, None, None)}
