"""Plain-Python statements of the upload typing rules, used to check the
Spark readers line by line on small tables."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

from tillroll.schemas import ITEM_FIELDS, RECEIPT_FIELDS

INT_RE = re.compile(r"-?[0-9]+")
NUM_RE = re.compile(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)|NaN")
TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")


def cells(text: str) -> list:
    return [c if c != "" else None for c in next(csv.reader([text]))]


def typed(raw, kind):
    """(value, failed) for one cell."""
    if raw is None:
        return None, False
    if kind == "int":
        ok = INT_RE.fullmatch(raw) is not None and -(2**31) <= int(raw) < 2**31
        return (int(raw), False) if ok else (None, True)
    if kind == "double":
        return (float(raw), False) if NUM_RE.fullmatch(raw) else (None, True)
    if kind == "timestamp_ntz":
        if not TS_RE.fullmatch(raw):
            return None, True
        try:
            return dt.datetime.strptime(raw, "%Y-%m-%d %H:%M:%S.%f"), False
        except ValueError:
            return None, True
    if kind == "boolean":
        return raw.lower() == "true", False
    return raw, False


def kind_of(dtype) -> str:
    return dtype.simpleString()


def scan(lines, fields):
    """Rows of (file_name, line_no, *typed, bad_cells, reason)."""
    out = []
    for file_name, line_no, line in lines:
        if line_no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        cs = cells(text)
        values, bad = [], []
        bad_number = bad_date = False
        for i, (name, dtype) in enumerate(fields):
            raw = cs[i] if i < len(cs) else None
            value, failed = typed(raw, kind_of(dtype))
            values.append(value)
            if failed:
                bad.append(name)
                if kind_of(dtype) in ("int", "double"):
                    bad_number = True
                else:
                    bad_date = True
        extra = any(c is not None for c in cs[len(fields):])
        if extra:
            bad.append("extra")
        reason = "extra_cells" if extra else "bad_number" if bad_number else "bad_date" if bad_date else None
        out.append((file_name, line_no, *values, bad, reason))
    return out


def scan_receipts(lines):
    return scan(lines, RECEIPT_FIELDS)


def scan_items(lines):
    return scan(lines, ITEM_FIELDS)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b
