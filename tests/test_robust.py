"""What must hold on a cluster, after a stop, and in any time zone."""

import os

import pytest
from pyspark.sql import functions as F
from tillroll.functions.dates import format_timestamp_text, microseconds_between
from tillroll.operators.quantiles import lower_median
from tillroll.plans import ingest
from tillroll.schemas import RECEIPT_FIELDS
from tillroll.sources.tables import read_table


@pytest.fixture()
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_clock_changes_play_no_part(spark, new_york):
    rows = spark.sql("""SELECT timestamp_ntz'2021-03-14 01:30:00' AS a, timestamp_ntz'2021-03-14 02:30:00.05' AS b,
                               timestamp_ntz'2021-03-13 23:00:00' AS c""")
    got = rows.select(format_timestamp_text("a"), format_timestamp_text("b"), microseconds_between("a", "b"),
                      microseconds_between("b", "c")).first()
    assert tuple(got) == ("2021-03-14 01:30:00.000", "2021-03-14 02:30:00.050", 3_600_050_000, -12_600_050_000)


def test_half_written_batches_are_loaded_again(spark, scratch, odd_dir):
    lines = read_table(spark, odd_dir, "receipt_lines")
    whole = ingest.ingest_receipt_uploads(lines, f"{scratch}/whole")
    expected = ingest.ingested_table(spark, f"{scratch}/whole", RECEIPT_FIELDS).count()
    # A stop after the ledger had been moved into place, before the data was.
    spark.read.parquet(f"{whole}/kind=ledger").write.parquet(f"{scratch}/table/batch=stopped/kind=ledger")
    assert ingest.loaded_files(spark, f"{scratch}/table") is None
    assert ingest.ingest_receipt_uploads(lines, f"{scratch}/table") is not None
    assert ingest.ingest_receipt_uploads(lines, f"{scratch}/table") is None
    assert ingest.ingested_table(spark, f"{scratch}/table", RECEIPT_FIELDS).count() == expected


def test_unreadable_tables_are_not_taken_for_empty_ones(spark, scratch, odd_dir):
    os.makedirs(f"{scratch}/table/batch=broken")
    for name in ("_SUCCESS", "part-0.parquet"):
        with open(f"{scratch}/table/batch=broken/{name}", "w") as file:
            file.write("made up for the test: not Parquet")
    with pytest.raises(Exception):
        ingest.ingest_receipt_uploads(read_table(spark, odd_dir, "receipt_lines"), f"{scratch}/table")


def test_median_of_a_group_with_one_dominant_bucket(spark):
    values = [(1, v / 1000) for v in range(999)] + [(1, 0.5)] * 2000 + [(1, 7.0), (2, 3.0), (2, None)]
    df = spark.createDataFrame(values, "g int, v double")
    got = {tuple(r) for r in lower_median(df, ["g"], "v", F.floor("v")).collect()}
    assert got == {(1, 3000, 0.5, 0.0, 7.0), (2, 1, 3.0, 3.0, 3.0)}
