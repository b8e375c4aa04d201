"""Analyses without a fixed expected output, checked by their purpose."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators.forecast import state_spend_forecast
from tillroll.operators.reviews import receipt_risks, review_outcomes
from tillroll.operators.stores import store_name_matches
from tillroll.sources.tables import read_table


def test_store_spellings_match_their_chain(spark):
    # Made-up spellings of two chains: case, spaces, punctuation, junk suffix.
    names = ["Maple Grocer"] * 3 + ["MAPLE GROCER", "Maple Grocer  ", "Maple Grocer #SALE SALE " * 50,
                                    '"The Best" Mart', "the best mart", "Maplewood"]
    df = spark.createDataFrame([(n,) for n in names], "store_name string")
    got = {r.store_name: (r.chain, r.chain_name) for r in store_name_matches(df).collect()}
    assert {got[n][0] for n in names[:6]} == {"maple grocer"}
    assert {got[n][1] for n in names[:6]} == {"Maple Grocer"}
    assert got['"The Best" Mart'][0] == got["the best mart"][0] == "the best mart"
    assert got["Maplewood"][0] == "maplewood"


def test_store_chains_on_tables(spark, medium_dir):
    rows = store_name_matches(read_table(spark, medium_dir, "receipts")).collect()
    long_names = [r for r in rows if len(r.store_name) > 200]
    assert long_names and all(len(r.chain) < 40 for r in long_names)


def test_forecast_extends_a_line(spark):
    # Made-up receipts whose monthly totals grow by 10 a month.
    rows = [("WI", dt.datetime(2020, m, 15), 100.0 + 10 * (m - 1)) for m in range(1, 13)]
    df = spark.createDataFrame(rows, "store_state string, receipt_purchase_date timestamp_ntz, receipt_total double")
    got = state_spend_forecast(df, "2020-01-01 00:00:00", "2021-01-01 00:00:00", 2).orderBy("month").collect()
    assert [r.month for r in got] == [dt.date(2021, 1, 1), dt.date(2021, 2, 1)]
    assert abs(got[0].forecast - 220.0) < 1e-6 and abs(got[1].forecast - 230.0) < 1e-6


def test_risks_find_bad_receipts_that_were_not_learnt_from(spark, medium_dir):
    receipts, items, reviews = (read_table(spark, medium_dir, name) for name in ("receipts", "receipt_items", "receipt_reviews"))
    held_out = F.pmod(F.xxhash64("receipt_id"), F.lit(3)) == 0
    risks = receipt_risks(receipts, items, reviews.where(~held_out))
    assert risks.count() == receipts.where("receipt_id is not null").select("receipt_id").distinct().count()
    found = risks.join(review_outcomes(reviews.where(held_out)), "receipt_id").orderBy(F.desc("score")).select("bad").collect()
    bad = int(sum(r.bad for r in found))
    # Among as many receipts as are bad, one in 25 would be by chance.
    assert bad > 15 and sum(r.bad for r in found[:bad]) >= 0.35 * bad


def test_risks_without_bad_reviews(spark, odd_dir):
    receipts, items, reviews = (read_table(spark, odd_dir, name) for name in ("receipts", "receipt_items", "receipt_reviews"))
    for none in (reviews.limit(0), reviews.where("outcome = 'ok'")):
        assert {r.score for r in receipt_risks(receipts, items, none).select("score").distinct().collect()} == {0.0}


def test_chain_totals_add_up_their_spellings(spark, medium_dir):
    from tillroll.operators.stores import chain_totals

    receipts = read_table(spark, medium_dir, "receipts")
    chains = chain_totals(receipts).collect()
    spellings = store_name_matches(receipts).collect()
    per_chain = {}
    for r in spellings:
        per_chain[r.chain] = per_chain.get(r.chain, 0) + r.n_receipts
    assert {c.chain: c.n_receipts for c in chains} == per_chain
    assert sum(c.n_receipts for c in chains) == receipts.where("store_name is not null").count()
