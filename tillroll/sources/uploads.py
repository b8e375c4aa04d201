"""Typing of raw CSV uploads kept as text lines.

An upload table has one row per text line of an uploaded CSV file:
``file_name``, ``line_no`` (from 1) and ``line``.  Line 1 of every file is
its header.  Data lines are split on commas outside double quotes, cells are
mapped to columns by position (or by the file's header names) and typed with
strict rules; a cell that fails its type becomes NULL and is named in
``bad_cells`` so that the line can be quarantined instead of loaded.

Each line is parsed on its own, so the work spreads over all tasks with no
shuffle, whatever the size of the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import YEAR_PATTERN, parse_strict_timestamp
from tillroll.functions.numbers import parse_strict_int, parse_strict_number
from tillroll.schemas import ITEM_FIELDS, RECEIPT_FIELDS

# One CSV cell after its leading comma: a quoted cell (inner quotes doubled)
# or an unquoted run of non-commas.  Possessive quantifiers keep the regex
# engine from backtracking or recursing on very long cells.
CELL_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'

NUMBER_TYPES = (T.IntegerType, T.LongType, T.DoubleType)


def strip_line_end(line) -> Column:
    """Drop the carriage return a Windows-style line keeps at its end."""
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def raw_csv_cells(text) -> Column:
    """Split one CSV line into its cells, quotes and all."""
    text = F.col(text) if isinstance(text, str) else text
    # Most lines hold no quote at all: a plain split on commas is exact for
    # them and much cheaper than the quote-aware pattern.
    return F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CELL_PATTERN), 1)
    )


def split_once(text) -> Column:
    """A column ``cells`` with the raw cells of a line.

    A plain column would be put in place of every mention of it once Spark
    moves the filters of a query below it, and each line would be split dozens
    of times.  Spark moves no filter below a generator.
    """
    return F.inline(F.array(F.struct(raw_csv_cells(text).alias("cells"))))


def unquote_cell(cell: Column) -> Column:
    """The text of a raw cell: quotes around it go and ``""`` inside becomes
    ``"``; an empty cell is NULL."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(cell == "", F.lit(None)).when(quoted, F.nullif(inner, F.lit(""))).otherwise(cell)


def split_csv_cells(text) -> Column:
    """Split one CSV line into the texts of its cells, otherwise kept as
    written, spaces and case included."""
    return F.transform(raw_csv_cells(text), unquote_cell)


def surplus_cells(cells: Column, n: int) -> Column:
    """Whether a raw cell after the first ``n`` holds anything."""
    beyond = F.slice(cells, n + 1, F.greatest(F.size(cells) - n, F.lit(0)))
    return F.size(F.array_remove(F.array_remove(beyond, ""), '""')) > 0


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of the uploads: not a header, not blank; adds ``text``,
    the line without its final carriage return."""
    return (
        lines.where(F.col("line_no") != 1)
        .withColumn("text", strip_line_end("line"))
        .where(F.col("text") != "")
    )


def typed_cell(raw: Column, dtype):
    """(typed value, failed) for one raw cell of the given Spark type."""
    if isinstance(dtype, T.IntegerType):
        value = parse_strict_int(raw)
    elif isinstance(dtype, T.DoubleType):
        value = parse_strict_number(raw)
    elif isinstance(dtype, T.TimestampNTZType):
        value = parse_strict_timestamp(raw)
    elif isinstance(dtype, T.BooleanType):
        # "true" in any letter case is true; any other text is false.
        return F.when(raw.isNotNull(), F.lower(raw) == "true"), F.lit(False)
    else:
        return raw, F.lit(False)
    return value, raw.isNotNull() & value.isNull()


def _scan_by_position(lines: DataFrame, fields, keep_text: bool) -> DataFrame:
    n = len(fields)
    parsed = data_lines(lines).select("file_name", "line_no", "line", split_once("text"))
    typed, failures, kinds = [], [], []
    for i, (name, dtype) in enumerate(fields):
        value, failed = typed_cell(unquote_cell(F.get(F.col("cells"), i)), dtype)
        typed.append(value.cast(dtype).alias(name))
        failures.append(F.when(failed, F.lit(name)))
        kinds.append((failed, dtype))
    extra = surplus_cells(F.col("cells"), n)
    failures.append(F.when(extra, F.lit("extra")))
    bad_number = F.lit(False)
    bad_date = F.lit(False)
    for failed, dtype in kinds:
        if isinstance(dtype, NUMBER_TYPES):
            bad_number = bad_number | failed
        elif isinstance(dtype, T.TimestampNTZType):
            bad_date = bad_date | failed
    reason = (
        F.when(extra, F.lit("extra_cells"))
        .when(bad_number, F.lit("bad_number"))
        .when(bad_date, F.lit("bad_date"))
    )
    columns = ["file_name", "line_no", *typed, F.array_compact(F.array(*failures)).alias("bad_cells")]
    if keep_text:
        columns += ["line", reason.alias("reason")]
    return parsed.select(*columns)


def scan_receipts_by_position(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Type receipt upload lines into the 16 receipt columns by position.

    Adds ``bad_cells``: the columns whose cell failed its type, in column
    order, then ``extra`` when a 17th or later cell is non-empty.  With
    ``keep_text`` the raw ``line`` and the quarantine ``reason`` are kept.
    """
    return _scan_by_position(lines, RECEIPT_FIELDS, keep_text)


def scan_items_by_position(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Type item upload lines into the 13 receipt-item columns by position."""
    return _scan_by_position(lines, ITEM_FIELDS, keep_text)


def quarantine_lines(scanned: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with the first reason that applies:
    ``extra_cells``, ``bad_number`` or ``bad_date``.

    ``scanned`` is the output of a positional scan made with ``keep_text``.
    """
    return scanned.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def loadable_lines(scanned: DataFrame, fields) -> DataFrame:
    """Lines whose every cell typed cleanly: the rows an ingest may load."""
    names = [name for name, _ in fields]
    return scanned.where(F.size("bad_cells") == 0).select("file_name", "line_no", *names)


def file_headers(lines: DataFrame) -> DataFrame:
    """``(file_name, header)``: the column names of each file in lower case."""
    names = F.transform(split_csv_cells(strip_line_end("line")), lambda c: F.lower(c))
    return lines.where(F.col("line_no") == 1).select("file_name", names.alias("header"))


def scan_receipts_by_header(lines: DataFrame, names=None) -> DataFrame:
    """Read receipt uploads as text columns named by each file's header.

    Header names are lower-cased; ``names`` lists the output columns (the 16
    receipt columns by default).  A cell is found through its own file's
    header, so files whose columns come in another order still line up.
    Cells stay text exactly as written; missing cells are NULL.
    """
    names = list(names or [name for name, _ in RECEIPT_FIELDS])
    positions = file_headers(lines).select(
        "file_name", *[F.array_position("header", F.lit(n)).alias(f"pos_{n}") for n in names]
    )
    parsed = data_lines(lines).select("file_name", "line_no", split_once("text"))
    # One header row per file: Spark broadcasts them if they turn out small,
    # and otherwise splits the partitions of files with many lines.
    joined = parsed.join(positions, "file_name", "inner")
    return joined.select(
        "file_name",
        "line_no",
        *[unquote_cell(F.get(F.col("cells"), F.col(f"pos_{n}").cast("int") - 1)).alias(n) for n in names],
    )


def scan_typed_by_header(lines: DataFrame, fields, needed: list[str]) -> DataFrame:
    """Type upload lines into the columns ``fields``, each found by its name
    in the file's own header.

    Cells that fail their type, missing cells and columns that a file lacks
    are NULL, and cells beyond the header are dropped.  A file without one of
    the ``needed`` columns would silently change the results, so it raises
    ``ValueError``.
    """
    lacking = F.explode(F.array_except(F.array(*[F.lit(n) for n in needed]), "header"))
    first = file_headers(lines).select("file_name", lacking.alias("column")).orderBy("file_name", "column").first()
    if first:
        raise ValueError(f"{first['file_name']} has no column {first['column']}")
    named = scan_receipts_by_header(lines, [name for name, _ in fields])
    return named.select("file_name", "line_no", *[typed_cell(F.col(name), dtype)[0].cast(dtype).alias(name) for name, dtype in fields])


def _typed_lines_statement(table: str, fields) -> str:
    """A DuckDB statement of the positional typing rules over an upload
    table registered under ``table``: one row per data line with the typed
    columns, ``bad_cells``, ``reason`` and the stored ``line``."""
    n = len(fields)
    cell = "c[{i}]"
    unquoted = ("CASE WHEN {c} = '' THEN NULL WHEN {c} LIKE '\"%\"' AND length({c}) >= 2 "
                "THEN nullif(replace(substring({c}, 2, length({c}) - 2), '\"\"', '\"'), '') ELSE {c} END")
    patterns = {
        "int": r"-?[0-9]+",
        "double": r"-?([0-9]+\.?[0-9]*|\.[0-9]+)|NaN",
        "timestamp_ntz": YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}",
    }
    casts = {"int": "INTEGER", "double": "DOUBLE", "timestamp_ntz": "TIMESTAMP"}
    values, fails, number_fails, date_fails = [], [], [], []
    for i, (name, dtype) in enumerate(fields):
        kind = dtype.simpleString()
        text = unquoted.format(c=cell.format(i=i + 1))
        if kind in patterns:
            value = (f"CASE WHEN regexp_full_match({text}, '{patterns[kind]}') "
                     f"THEN TRY_CAST({text} AS {casts[kind]}) END")
            failed = f"({text} IS NOT NULL AND ({value}) IS NULL)"
            (number_fails if kind in ("int", "double") else date_fails).append(failed)
            fails.append(f"CASE WHEN {failed} THEN '{name}' END")
        elif kind == "boolean":
            value = f"CASE WHEN {text} IS NOT NULL THEN lower({text}) = 'true' END"
        else:
            value = text
        values.append(f"{value} AS {name}")
    extra = f"len(list_filter(c[{n + 1}:], lambda x: x NOT IN ('', '\"\"'))) > 0"
    fails.append(f"CASE WHEN {extra} THEN 'extra' END")
    reason = (f"CASE WHEN {extra} THEN 'extra_cells' "
              f"WHEN {' OR '.join(number_fails) or 'false'} THEN 'bad_number' "
              f"WHEN {' OR '.join(date_fails) or 'false'} THEN 'bad_date' END")
    return (
        "SELECT file_name, line_no, " + ", ".join(values)
        + ", list_filter([" + ", ".join(fails) + "], lambda x: x IS NOT NULL) AS bad_cells, "
        + reason + " AS reason, line\n"
        + "FROM (SELECT file_name, line_no, line, regexp_extract_all(',' || text, "
        + "',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1) AS c\n"
        + "      FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM " + table + ")\n"
        + "      WHERE line_no <> 1 AND text <> '')"
    )


# DuckDB statements of the positional typing rules, over the upload tables
# registered under their own names.
TYPED_RECEIPT_LINES_SQL = _typed_lines_statement("receipt_lines", RECEIPT_FIELDS)
TYPED_ITEM_LINES_SQL = _typed_lines_statement("item_lines", ITEM_FIELDS)

_RECEIPT_NAMES = ", ".join(name for name, _ in RECEIPT_FIELDS)
_ITEM_NAMES = ", ".join(name for name, _ in ITEM_FIELDS)

SCAN_RECEIPTS_SQL = f"SELECT file_name, line_no, {_RECEIPT_NAMES}, bad_cells FROM ({TYPED_RECEIPT_LINES_SQL})"
SCAN_RECEIPT_ITEMS_SQL = f"SELECT file_name, line_no, {_ITEM_NAMES}, bad_cells FROM ({TYPED_ITEM_LINES_SQL})"
QUARANTINE_RECEIPT_LINES_SQL = (
    f"SELECT file_name, line_no, line, reason FROM ({TYPED_RECEIPT_LINES_SQL}) WHERE reason IS NOT NULL"
)
QUARANTINE_ITEM_LINES_SQL = (
    f"SELECT file_name, line_no, line, reason FROM ({TYPED_ITEM_LINES_SQL}) WHERE reason IS NOT NULL"
)
LOADED_RECEIPT_LINES_SQL = f"SELECT file_name, line_no, {_RECEIPT_NAMES} FROM ({TYPED_RECEIPT_LINES_SQL}) WHERE len(bad_cells) = 0"
LOADED_ITEM_LINES_SQL = f"SELECT file_name, line_no, {_ITEM_NAMES} FROM ({TYPED_ITEM_LINES_SQL}) WHERE len(bad_cells) = 0"
