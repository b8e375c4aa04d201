"""Typing of raw CSV upload lines, checked line by line against a plain
Python statement of the rules, plus a hand-made upload with known results."""

import csv
import os

import pytest

from tests import brute
from tests.conftest import assert_rows_match
from tillroll.operators import reports as R
from tillroll.schemas import RECEIPT_COLUMNS
from tillroll.sources.tables import read_table
from tillroll.sources.uploads import (
    quarantine_lines,
    scan_items_by_position,
    scan_receipts_by_header,
    scan_receipts_by_position,
    split_csv_cells,
)


def _lines(spark, tables_dir, name):
    df = read_table(spark, tables_dir, name)
    return df, [tuple(r) for r in df.select("file_name", "line_no", "line").collect()]


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_receipt_lines_match_plain_python(spark, request, which):
    df, lines = _lines(spark, request.getfixturevalue(which), "receipt_lines")
    expected = brute.scan_receipts(lines)
    actual = scan_receipts_by_position(df, keep_text=True).drop("line").collect()
    assert_rows_match(actual, [tuple(e) for e in expected], ordered=False)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_item_lines_match_plain_python(spark, request, which):
    df, lines = _lines(spark, request.getfixturevalue(which), "item_lines")
    expected = brute.scan_items(lines)
    actual = scan_items_by_position(df, keep_text=True).drop("line").collect()
    assert_rows_match(actual, [tuple(e) for e in expected], ordered=False)


def test_quarantine_reasons(spark, medium_dir):
    df, lines = _lines(spark, medium_dir, "receipt_lines")
    text = {(f, n): line for f, n, line in lines}
    expected = [(r[0], r[1], text[(r[0], r[1])], r[-1]) for r in brute.scan_receipts(lines) if r[-1]]
    actual = quarantine_lines(scan_receipts_by_position(df, keep_text=True)).collect()
    assert expected, "the uploads hold lines with problems"
    assert_rows_match(actual, expected, ordered=False)


def test_by_header_keeps_text(spark, medium_dir):
    df, lines = _lines(spark, medium_dir, "receipt_lines")
    headers = {f: [c.lower() for c in brute.cells(line.rstrip("\r"))] for f, n, line in lines if n == 1}
    expected = []
    for f, n, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if n == 1 or text == "":
            continue
        cs = brute.cells(text)
        named = dict(zip(headers[f], cs))
        expected.append((f, n, *[named.get(c) for c in RECEIPT_COLUMNS]))
    actual = scan_receipts_by_header(df).collect()
    assert_rows_match(actual, expected, ordered=False)


def test_split_handles_quotes(spark):
    # Made-up lines covering quoted commas, doubled quotes and empty cells.
    rows = [('a,"b,c",,"d ""e"""',), ('"",x,',), (' sp ,"",',)]
    got = spark.createDataFrame(rows, "t string").select(split_csv_cells("t").alias("c")).collect()
    assert [r.c for r in got] == [["a", "b,c", None, 'd "e"'], [None, "x", None], [" sp ", None, None]]


# A hand-made upload pair: each line exercises one rule (see the item
# descriptions); the values are invented for the test.
RECEIPTS_CSV = """RECEIPT_ID,STORE_NAME,STORE_ADDRESS,STORE_CITY,STORE_STATE,STORE_ZIP,STORE_PHONE,STORE_NUMBER,USER_ID,SCAN_DATE,RECEIPT_PURCHASE_DATE,RECEIPT_TOTAL,RECEIPT_ITEM_COUNT,CONSUMER_USER_AGENT,MODIFY_DATE,DIGITAL_RECEIPT
r1,"Acme, Inc.",1 Main St,Madison,WI,53703,555-0100,007,u1,2021-03-10 09:00:00.000,2021-03-09 18:30:00.000,100.00,2,app/1.0,2021-03-10 09:05:00.000,TRUE
r2,"The ""Best"", Mart",,Chicago,IL,60601,,12,u2,2021-04-15 12:15:00.250,2021-04-15 12:00:00.000,50.25,2,,,yes
r3,Corner,,Madison,WI,,,,u1,2021-03-01 08:00:00.000,2021-01-20 10:00:00.000,20.00
r4,Edge,,Boston,MA,02108,,,u3,2021-02-28 12:00:00.000,2021-02-28 12:00:00.000,999.00,,,,
r5,Edge,,Boston,MA,02108,,,u3,2021-02-28 12:00:00.001,2021-02-28 12:00:00.001,50.25
r6,NoState,,,,,,,,2021-03-20 10:00:00.000,2021-03-20 10:00:00.000,7.50
r7,NoTotal,,Austin,TX,,,,u4,2021-03-21 10:00:00.000,2021-03-21 10:00:00.000
r8,NoDates,,Austin,TX,,,,u5,,,30.00
,NoId,,Madison,WI,,,,u1,2021-03-22 10:00:00.000,2021-03-22 10:00:00.000,5.00"""

ITEMS_CSV = """REWARDS_RECEIPT_ID,ITEM_INDEX,RECEIPT_DESCRIPTION,BARCODE_ORIG,BARCODE,QUANTITY,ITEM_PRICE,DISCOUNTED_PRICE,WEIGHT,REWARDS_GROUP,BRAND,CATEGORY,PRODUCT_NAME
r1,0,HALF OFF,0001,0001,3,10.00,5.00,0.5,G1,BrandA,Snacks,Chips
r1,1,FULL PRICE,,,1,90.00,90.00,,,,Snacks
r2,0,COMMA IN KEY,,,1,20.00,15.00,,,,"Beer, Wine"
r2,1,ZERO PRICE,,,1,0.00,3.00,,,,Snacks
r3,0,OLD PURCHASE,,,1,10.00,1.00,,,,Snacks
r4,0,ON CUTOFF,,,1,10.00,1.00,,,,Snacks
r5,0,MARKUP,,,1,4.00,5.00,,,,Dairy
r5,1,NO DISCOUNTED PRICE,,,1,4.00,,,,,Dairy
r5,2,NO PRICE,,,1,,2.00,,,,Dairy
r6,0,NO CATEGORY,,,1,4.00,2.00
r7,0,BOUGHT,,,1,5.00,4.00,,,,Returns
r7,1,REFUNDED,,,1,-5.00,-5.00,,,,Returns
r8,0,NO DATE,,,1,10.00,1.00,,,,Snacks
r99,0,ORPHAN,,,1,10.00,1.00,,,,Snacks
,0,NO ID,,,1,10.00,5.00,,,,Unkeyed"""

AS_OF = "2021-03-31 12:00:00"


def _upload(spark, name, text):
    rows = [(name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_hand_made_upload_typing(spark):
    receipts = scan_receipts_by_position(_upload(spark, "r.csv", RECEIPTS_CSV))
    r1 = receipts.where("receipt_id = 'r1'").first()
    r2 = receipts.where("receipt_id = 'r2'").first()
    assert r1.store_name == "Acme, Inc." and r1.store_number == 7 and r1.digital_receipt is True
    assert r2.store_name == 'The "Best", Mart' and r2.digital_receipt is False
    assert receipts.where("receipt_id = 'r4'").first().store_zip == "02108"
    assert receipts.where("size(bad_cells) > 0").count() == 0
