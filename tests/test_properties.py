"""Generated inputs: quote-aware splitting against Python's csv module, and
the month arithmetic against plain calendar arithmetic."""

import csv
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.sources.uploads import split_csv_cells

# Generated cell text: letters, digits, spaces, commas, quotes and accents.
cell_text = st.text(alphabet=st.sampled_from(list('ab Z9,"é-.')), max_size=12)
rows = st.lists(st.lists(cell_text, min_size=1, max_size=8), min_size=1, max_size=60)


def _encode(cells):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(cells)
    return buffer.getvalue()


@settings(max_examples=15, deadline=None)
@given(rows)
def test_split_matches_python_csv(spark, generated):
    lines = [_encode(cells) for cells in generated]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.cells for r in df.select("i", split_csv_cells("line").alias("cells")).collect()}
    for i, cells in enumerate(generated):
        expected = [c if c != "" else None for c in next(csv.reader([lines[i]]))]
        assert got[i] == expected, lines[i]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2060, 12, 31)),
                          st.integers(min_value=0, max_value=400)), min_size=1, max_size=50))
def test_months_before_matches_calendar_arithmetic(spark, cases):
    from pyspark.sql import functions as F

    from tillroll.functions.calendar import shift_months
    from tillroll.functions.dates import months_before

    df = spark.createDataFrame([(i, t.isoformat(sep=" "), m) for i, (t, m) in enumerate(cases)],
                               "i int, t string, m int")
    got = df.select("i", months_before(F.col("t").cast("timestamp_ntz"), F.col("m")).alias("r")).collect()
    for row in got:
        moment, months = cases[row.i]
        assert row.r == shift_months(moment, -months)


# Generated cell text from the characters numbers, dates and common junk use.
junk_text = st.text(alphabet=st.sampled_from(list("0123456789-.: NaE+$,")), min_size=1, max_size=25)


@settings(max_examples=10, deadline=None)
@given(st.lists(junk_text, min_size=1, max_size=80))
def test_strict_cell_typing_matches_plain_rules(spark, texts):
    from tests import brute
    from tillroll.functions import parse_strict_int, parse_strict_number, parse_strict_timestamp

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", parse_strict_int("t").alias("a"), parse_strict_number("t").alias("b"),
                    parse_strict_timestamp("t").alias("c")).collect()
    for row in got:
        text = texts[row.i]
        assert brute.same_value(row.a, brute.typed(text, "int")[0]), text
        assert brute.same_value(row.b, brute.typed(text, "double")[0]), text
        assert row.c == brute.typed(text, "timestamp_ntz")[0], text


# Generated text in the timestamp layout, with impossible dates and times.
layout_text = st.from_regex(r"[0-9]{4}-[01][0-9]-[0-3][0-9] [0-2][0-9]:[0-6][0-9]:[0-6][0-9]\.[0-9]{3}",
                            fullmatch=True)


@settings(max_examples=10, deadline=None)
@given(st.lists(layout_text, min_size=1, max_size=80))
def test_timestamp_validation_matches_the_calendar(spark, texts):
    from tests import brute
    from tillroll.functions import parse_strict_timestamp

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for row in df.select("i", parse_strict_timestamp("t").alias("c")).collect():
        assert row.c == brute.typed(texts[row.i], "timestamp_ntz")[0], texts[row.i]
