"""Sketches, market baskets, duplicate clusters, category prediction,
merges and ingest, each checked against a brute-force statement or its
stated error bound."""

import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import assert_rows_match
from tillroll.operators import approx, baskets, classify, clusters, merge
from tillroll.plans import ingest
from tillroll.schemas import ITEM_FIELDS, RECEIPT_FIELDS
from tillroll.sources.tables import read_table
from tillroll.sources.uploads import loadable_lines, scan_items_by_position, scan_receipts_by_position


def test_distinct_users_within_bound(spark, medium_dir):
    receipts = read_table(spark, medium_dir, "receipts")
    exact = {r.s: r.n for r in receipts.where("store_state is not null and user_id is not null")
             .groupBy("store_state").agg(F.countDistinct("user_id")).toDF("s", "n").collect()}
    errors = []
    for r in approx.approx_distinct_users_by_state(receipts).collect():
        err = abs(r.approx_users - exact[r.state]) / exact[r.state]
        assert err <= 0.10
        errors.append(err)
    assert sum(errors) / len(errors) <= 0.05


def test_quantiles_within_rank_bound(spark, medium_dir):
    receipts = read_table(spark, medium_dir, "receipts")
    values = defaultdict(list)
    for s, t in receipts.select("store_state", "receipt_total").collect():
        if s is not None and t is not None and not math.isnan(t):
            values[s].append(t)
    for r in approx.approx_total_quantiles(receipts).collect():
        xs = values[r.state]
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in xs if x < v)
            equal = sum(1 for x in xs if x == v)
            assert equal > 0
            assert below <= (q + 0.01) * len(xs) and below + equal >= (q - 0.01) * len(xs)


def _assert_top_barcodes_within_bounds(items):
    rows = [b for (b,) in items.select("barcode").collect()]
    counts, n = Counter(b for b in rows if b is not None), len(rows)
    got = {r.barcode: r.approx_rows for r in approx.approx_top_barcodes(items).collect()}
    assert {b for b, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(abs(c - counts[b]) <= 0.001 * n and counts[b] >= 0.005 * n for b, c in got.items())
    return got


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_top_barcodes_bounds(spark, request, which):
    assert _assert_top_barcodes_within_bounds(read_table(spark, request.getfixturevalue(which), "receipt_items"))


def test_top_barcodes_when_many_are_frequent_or_missing(spark):
    # Thirty barcodes on 1.5% of the rows each, half of the rows without one, and many rare ones.
    rows = [(f"top{i // 20 % 30}" if i % 20 < 9 else None if i % 20 < 19 else f"rare{i}",) for i in range(60_000)]
    assert len(_assert_top_barcodes_within_bounds(spark.createDataFrame(rows, "barcode string").repartition(7))) == 30
    assert approx.approx_top_barcodes(spark.createDataFrame([], "barcode string")).collect() == []


def _baskets(spark, tables_dir):
    items = read_table(spark, tables_dir, "receipt_items")
    sets = defaultdict(set)
    for rid, b in items.select("rewards_receipt_id", "barcode").collect():
        if rid is not None and b is not None:
            sets[rid].add(b)
    return items, [s for s in sets.values() if s]


def _frequent(basket_list, min_support):
    need = math.ceil(min_support * len(basket_list) - 1e-9)
    found, size = {}, 1
    singles = Counter(b for s in basket_list for b in s)
    level = {frozenset([b]): c for b, c in singles.items() if c >= need}
    while level:
        found.update(level)
        size += 1
        items = sorted({b for s in level for b in s})
        candidates = [frozenset(c) for c in itertools.combinations(items, size)
                      if all(frozenset(x) in level for x in itertools.combinations(c, size - 1))]
        counts = Counter()
        for s in basket_list:
            for c in candidates:
                if c <= s:
                    counts[c] += 1
        level = {c: k for c, k in counts.items() if k >= need}
    return found


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_frequent_itemsets_and_rules_match_brute_force(spark, request, which):
    items, basket_list = _baskets(spark, request.getfixturevalue(which))
    n = len(basket_list)
    expected = _frequent(basket_list, 0.01)
    got = baskets.frequent_itemsets(items, 0.01).collect()
    assert {tuple(r["items"]): r.n_baskets for r in got} == {tuple(sorted(k)): v for k, v in expected.items()}
    rules = []
    for s, k in expected.items():
        for y in s:
            x = s - {y}
            if x and k / expected[x] >= 0.3:
                rules.append((sorted(x), y, k / n, k / expected[x], (k / expected[x]) / (expected[frozenset([y])] / n)))
    got_rules = [(list(r.antecedent), r.consequent, r.support, r.confidence, r.lift)
                 for r in baskets.association_rules(items, 0.01, 0.3).collect()]
    assert_rows_match(got_rules, rules, ordered=False)
    pairs = {(r.barcode_a, r.barcode_b): r.n_baskets for r in baskets.frequent_barcode_pairs(items, 0.005).collect()}
    expected_pairs = {tuple(sorted(k)): v for k, v in _frequent(basket_list, 0.005).items() if len(k) == 2}
    assert pairs == expected_pairs


def test_duplicate_clusters_match_brute_force(spark, odd_dir):
    receipts = read_table(spark, odd_dir, "receipts")
    rows = [r for r in receipts.select("receipt_id", "user_id", "receipt_total", "receipt_purchase_date").collect()
            if None not in tuple(r)]
    parent = {r.receipt_id: r.receipt_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for r in rows:
        by_key[(r.user_id, r.receipt_total)].append(r)
    for group in by_key.values():
        for a, b in itertools.combinations(group, 2):
            if a.receipt_id != b.receipt_id and abs((a.receipt_purchase_date - b.receipt_purchase_date)
                                                    .total_seconds()) <= 300:
                parent[find(a.receipt_id)] = find(b.receipt_id)
    members = defaultdict(set)
    for rid in parent:
        members[find(rid)].add(rid)
    expected = [(rid, min(m), len(m)) for m in members.values() if len(m) >= 2 for rid in m]
    assert expected, "the odd tables hold duplicate uploads"
    got = clusters.duplicate_upload_clusters(receipts).collect()
    assert_rows_match(got, expected, ordered=False)


def test_category_classifier_holdout_accuracy(spark, medium_dir):
    items = read_table(spark, medium_dir, "receipt_items")
    predicted = {r.receipt_description: r.predicted for r in classify.category_predictions(items).collect()}
    labelled = classify.labelled_items(items).where("holdout and label is not null and receipt_description is not null")
    rows = labelled.select("receipt_description", "label").collect()
    hits = sum(1 for d, label in rows if predicted.get(d) == label)
    assert hits / len(rows) >= 0.6
    training_labels = {r.label for r in classify.labelled_items(items).where("not holdout and label is not null")
                       .select("label").distinct().collect()}
    assert set(predicted.values()) <= training_labels


def test_upsert_receipts_keeps_latest_record(spark, odd_dir):
    receipts = read_table(spark, odd_dir, "receipts")
    uploaded = loadable_lines(scan_receipts_by_position(read_table(spark, odd_dir, "receipt_lines")), RECEIPT_FIELDS)
    merged = merge.upsert_receipts(receipts, uploaded)
    again = merge.upsert_receipts(merged, uploaded)
    ids = {r[0] for r in receipts.select("receipt_id").union(uploaded.select("receipt_id")).collect()} - {None}
    got = merged.collect()
    assert {r.receipt_id for r in got} == ids and len(got) == len(ids)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, got), key=str)
    latest = defaultdict(lambda: None)
    for r in receipts.union(uploaded.select(*receipts.columns)).collect():
        if r.receipt_id and r.modify_date and (latest[r.receipt_id] is None or r.modify_date > latest[r.receipt_id]):
            latest[r.receipt_id] = r.modify_date
    for r in got:
        assert r.modify_date == latest[r.receipt_id]


def test_upsert_items_replaces_reuploaded_receipts(spark, odd_dir):
    items = read_table(spark, odd_dir, "receipt_items")
    lines = read_table(spark, odd_dir, "item_lines")
    uploaded = loadable_lines(scan_items_by_position(lines), ITEM_FIELDS)
    merged = merge.upsert_receipt_items(items, uploaded).collect()
    reuploaded = {r[0] for r in uploaded.select("rewards_receipt_id").collect()} - {None}
    kept = [r for r in items.collect() if r.rewards_receipt_id is None or r.rewards_receipt_id not in reuploaded]
    fresh = {(r.rewards_receipt_id, r.item_index) for r in uploaded.collect() if r.rewards_receipt_id is not None}
    assert len(merged) == len(kept) + len(fresh)


def test_ingest_loads_each_file_once(spark, scratch, odd_dir):
    lines = read_table(spark, odd_dir, "receipt_lines")
    files = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    root = f"{scratch}/receipts"
    # Files arrive in two deliveries; the second run sees the first again.
    ingest.ingest_receipt_uploads(lines.where(lines.file_name == files[0]), root)
    ingest.ingest_receipt_uploads(lines, root)
    assert ingest.ingest_receipt_uploads(lines, root) is None
    table = ingest.ingested_table(spark, root, RECEIPT_FIELDS).collect()
    raw = [tuple(r) for r in lines.select("file_name", "line_no", "line").collect()]
    expected = [r[:-2] for r in brute.scan_receipts(raw) if not r[-2]]
    assert_rows_match(table, expected, ordered=False)
    quarantined = ingest.ingested_quarantine(spark, root).count()
    assert quarantined == sum(1 for r in brute.scan_receipts(raw) if r[-1])


@pytest.mark.parametrize("fraction", [0.01])
def test_sample_is_seeded(spark, medium_dir, fraction):
    receipts = read_table(spark, medium_dir, "receipts")
    a = approx.sampled_state_totals(receipts, 20, "2021-07-01 00:00:00", fraction).collect()
    b = approx.sampled_state_totals(receipts, 20, "2021-07-01 00:00:00", fraction).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_connected_components_on_a_long_chain(spark):
    # A made-up path graph n0 - n1 - ... - n39 plus a separate pair.
    edges = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(39)] + [("x1", "x2")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in clusters.connected_components(df).collect()}
    assert {got[f"n{i:02d}"] for i in range(40)} == {"n00"}
    assert got["x1"] == got["x2"] == "x1"


def test_upserts_match_sql(spark, medium_dir, odd_dir):
    from tests.conftest import duck_rows
    from tillroll.plans import mining

    assert_rows_match(mining.upsert_receipts_job(spark, medium_dir).collect(),
                      duck_rows(medium_dir, merge.UPSERT_RECEIPTS_SQL), ordered=False)
    for tables_dir in (medium_dir, odd_dir):
        assert_rows_match(mining.upsert_receipt_items_job(spark, tables_dir).collect(),
                          duck_rows(tables_dir, merge.UPSERT_RECEIPT_ITEMS_SQL), ordered=False)
    # Records that tie on every ordering key may resolve either way; the
    # winning keys must agree.
    keys = "receipt_id, modify_date"
    got = mining.upsert_receipts_job(spark, odd_dir).selectExpr(*keys.split(", ")).collect()
    assert_rows_match(got, duck_rows(odd_dir, f"SELECT {keys} FROM ({merge.UPSERT_RECEIPTS_SQL})"), ordered=False)
