"""Removing rows by id without shuffling those that cannot match."""

import re

import pytest
from pyspark.sql import functions as F

from tests.test_plans import _plan
from tillroll.operators import merge


@pytest.mark.parametrize("marks", [merge.MARKS, 1000, 64])
def test_rows_without_ids_match_an_anti_join(spark, monkeypatch, marks):
    # With few marks most rows share one with some id.
    monkeypatch.setattr(merge, "MARKS", marks)
    rows = spark.range(2000).select(F.when(F.col("id") % 7 != 0, F.concat(F.lit("r"), F.col("id") % 900)).alias("key"), "id")
    ids = spark.range(0, 900, 3).select(F.concat(F.lit("r"), "id").alias("key"))
    expected = sorted(r.id for r in rows.join(ids, "key", "left_anti").collect())
    assert sorted(r.id for r in merge.without_ids(rows, ids, "key").collect()) == expected
    assert merge.without_ids(rows, ids.limit(0), "key").count() == 2000


def test_items_of_other_receipts_are_not_shuffled(spark):
    columns = "rewards_receipt_id string, item_index int, receipt_description string, barcode_orig string, barcode string, " \
              "quantity int, item_price double, discounted_price double, weight double, rewards_group string, brand string, " \
              "category string, product_name string"
    items = spark.createDataFrame([("a", *[None] * 12), ("b", *[None] * 12)], columns)
    uploaded = items.where("rewards_receipt_id = 'b'").withColumns({"file_name": F.lit("f"), "line_no": F.lit(2)})
    tree = _plan(merge.upsert_receipt_items(items, uploaded)).split("\n\n")[0]
    kept = tree[tree.index("Union"):].split("\n")[1:4]
    assert not re.search("Exchange|Sort", "".join(kept)) and "BroadcastHashJoin" in "".join(kept)
