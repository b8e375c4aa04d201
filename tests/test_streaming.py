"""Streaming jobs over a landing folder: each upload file is processed once,
across stops and restarts, and the results equal the batch jobs."""

from datetime import timedelta

from pyspark.sql import functions as F

from tests import brute
from tests.conftest import assert_rows_match
from tillroll.operators.reports import category_discounts, state_totals, user_totals
from tillroll.sources.tables import read_table
from tillroll.sources.uploads import scan_items_by_position, scan_receipts_by_position
from tillroll.streaming import uploads as S

AS_OF = "2021-07-01 00:00:00"


def _files(lines):
    return [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]


def _land(lines, name, landing):
    lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)


def test_ingest_and_totals_survive_restarts(spark, scratch, odd_dir):
    lines = read_table(spark, odd_dir, "receipt_lines")
    landing = f"{scratch}/landing"
    for name in _files(lines):
        _land(lines, name, landing)
        # Each run processes what has arrived and stops: a restart per file.
        S.ingest_receipts_stream(spark, landing, f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ck1")
        S.state_totals_stream(spark, landing, f"{scratch}/states", f"{scratch}/ck2", 20, AS_OF)
        S.user_totals_stream(spark, landing, f"{scratch}/users", f"{scratch}/ck3", 20, AS_OF)
    # A run with nothing new changes nothing.
    S.ingest_receipts_stream(spark, landing, f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ck1")
    raw = [tuple(r) for r in lines.select("file_name", "line_no", "line").collect()]
    scanned = brute.scan_receipts(raw)
    assert_rows_match(spark.read.parquet(f"{scratch}/table").collect(),
                      [r[:-2] for r in scanned if not r[-2]], ordered=False)
    assert spark.read.parquet(f"{scratch}/quarantine").count() == sum(1 for r in scanned if r[-1])
    typed = scan_receipts_by_position(lines)
    assert_rows_match(S.latest_epoch(spark, f"{scratch}/states").collect(),
                      state_totals(typed, 20, AS_OF).collect(), ordered=False)
    assert_rows_match(S.latest_per_key(spark, f"{scratch}/users", ["user_id"]).collect(),
                      user_totals(typed, 20, AS_OF).collect(), ordered=False)


def test_discounts_match_items_arriving_before_receipts(spark, scratch, odd_dir):
    receipt_lines = read_table(spark, odd_dir, "receipt_lines")
    item_lines = read_table(spark, odd_dir, "item_lines")
    receipts, items = f"{scratch}/receipts", f"{scratch}/items"
    receipt_lines.limit(0).write.parquet(receipts)
    for name in _files(item_lines):
        _land(item_lines, name, items)
        S.category_discount_parts_stream(spark, receipts, items, f"{scratch}/parts", f"{scratch}/ck", 20, AS_OF)
    for name in _files(receipt_lines):
        _land(receipt_lines, name, receipts)
        S.category_discount_parts_stream(spark, receipts, items, f"{scratch}/parts", f"{scratch}/ck", 20, AS_OF)
    expected = category_discounts(scan_items_by_position(item_lines), scan_receipts_by_position(receipt_lines),
                                  20, AS_OF).collect()
    assert_rows_match(S.category_discounts_from_parts(spark, f"{scratch}/parts").collect(), expected, tol=1e-6)


def test_dedup_passes_each_id_once(spark, scratch, odd_dir):
    lines = read_table(spark, odd_dir, "receipt_lines")
    landing = f"{scratch}/landing"
    for name in _files(lines):
        _land(lines, name, landing)
        S.dedup_receipts_stream(spark, landing, f"{scratch}/out", f"{scratch}/ck")
    raw = [tuple(r) for r in lines.select("file_name", "line_no", "line").collect()]
    first = {}
    for r in brute.scan_receipts(raw):
        rid = r[2]
        if rid is None or r[-2]:
            continue
        if rid not in first or (r[0], r[1]) < (first[rid][0], first[rid][1]):
            first[rid] = r
    expected = [(rid, r[0], r[1], r[2 + 11], r[2 + 14]) for rid, r in first.items()]
    assert_rows_match(S.first_sightings(spark, f"{scratch}/out").collect(), expected, ordered=False)


def test_hourly_scans_count_every_line(spark, scratch, odd_dir):
    lines = read_table(spark, odd_dir, "receipt_lines")
    landing = f"{scratch}/landing"
    for name in _files(lines):
        _land(lines, name, landing)
        S.hourly_scans_stream(spark, landing, f"{scratch}/hours", f"{scratch}/ck")
    got = S.hourly_scans(spark, f"{scratch}/hours", as_of=AS_OF).collect()
    truth = {}
    for r in scan_receipts_by_position(lines).where("scan_date is not null").select("scan_date").collect():
        hour = r.scan_date.replace(minute=0, second=0, microsecond=0)
        truth[hour] = truth.get(hour, 0) + 1
    # Every scan is counted, late ones and those dated in the future too.
    assert {r.hour: r.n_scans for r in got} == truth
    last = max(h for h in truth if str(h) <= AS_OF)
    assert all(r.closed == (r.hour + timedelta(hours=3) <= last) for r in got)


def test_ingest_keeps_watching_for_new_files(spark, scratch, odd_dir):
    lines = read_table(spark, odd_dir, "receipt_lines")
    files = _files(lines)
    landing = f"{scratch}/landing"
    _land(lines, files[0], landing)
    queries = S.ingest_receipts_stream(spark, landing, f"{scratch}/table", f"{scratch}/quarantine",
                                       f"{scratch}/ck", trigger="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
        for name in files[1:]:
            _land(lines, name, landing)
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    raw = [tuple(r) for r in lines.select("file_name", "line_no", "line").collect()]
    expected = [r for r in brute.scan_receipts(raw) if not r[-2]]
    assert spark.read.parquet(f"{scratch}/table").count() == len(expected)


def test_readers_need_no_folder_older_than_the_last_whole_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "EPOCHS_PER_TABLE", 3)
    write = S._epoch_writer(f"{scratch}/out", ["key"])
    expected = {}
    for batch_id, keys in enumerate([["a", "b", None], ["a"], ["c"], [None, "d"], ["b"], [], ["a"], ["e"]]):
        rows = [(k, batch_id) for k in keys]
        expected.update(rows)
        # A stopped micro-batch is written again.
        for _ in range(2):
            write(spark.createDataFrame(rows, "key string, n int"), batch_id)
        found = S.latest_per_key(spark, f"{scratch}/out", ["key"])
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected.items(), key=str)
    kept = spark.read.parquet(f"{scratch}/out").where("epoch >= 6")
    assert {r["key"] for r in kept.collect()} == set(expected)


def test_readers_skip_a_half_written_epoch(spark, scratch, odd_dir):
    lines = read_table(spark, odd_dir, "receipt_lines")
    _land(lines, _files(lines)[0], f"{scratch}/landing")
    S.state_totals_stream(spark, f"{scratch}/landing", f"{scratch}/states", f"{scratch}/ck1", 200, AS_OF)
    S.user_totals_stream(spark, f"{scratch}/landing", f"{scratch}/users", f"{scratch}/ck2", 200, AS_OF)
    for out, read in (("states", lambda path: S.latest_epoch(spark, path)), ("users", lambda path: S.latest_per_key(spark, path, ["user_id"]))):
        before = read(f"{scratch}/{out}").collect()
        # Some files of the next epoch are in place, but not its completion marker.
        read(f"{scratch}/{out}").limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/{out}/epoch=1")
        assert before and sorted(map(str, read(f"{scratch}/{out}").collect())) == sorted(map(str, before))


def test_no_receipt_is_passed_on_twice(spark, scratch, odd_dir):
    lines = read_table(spark, odd_dir, "receipt_lines")
    for name in _files(lines)[:4]:
        _land(lines, name, f"{scratch}/landing")
        # The same upload again, under a later name.
        _land(lines.withColumn("file_name", F.concat("file_name", F.lit("-again"))), f"{name}-again", f"{scratch}/landing")
        S.dedup_receipts_stream(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck")
    written = spark.read.parquet(f"{scratch}/out")
    assert 0 < written.count() == written.select("receipt_id").distinct().count()
    assert written.where("file_name like '%-again'").isEmpty()
