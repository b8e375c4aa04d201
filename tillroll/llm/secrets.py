"""Secrets in texts: passwords and keys in assignments, access keys and long
hexadecimal strings, and the token formats of some services.

All rules are compiled into one automaton (:mod:`tillroll.llm.automaton`)
that reads each text once.  Where it reports a match, the rules are applied
to those few bytes to get the exact span of each kind.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.automaton import active_spans, compile_rules
from tillroll.llm.rows import map_texts, text_offsets

# Kind, expression, letters in either case, group whose length counts, and the
# least length.  Shorter matches use up their text but are not reported.
RULES = [
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", False, 0, 20),
    ("hex", r"[0-9a-f]+", False, 0, 24),
    ("github", r"gh[oprsu]_[A-Za-z0-9]+", False, 0, 40),
    ("slack", r"xox[abprs]-[A-Za-z0-9-]+", False, 0, 15),
    ("google", r"AIza[A-Za-z0-9_-]+", False, 0, 39),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", False, 0, 1),
]
KINDS = [kind for kind, *_ in RULES]
# Ordinary words hold short hexadecimal runs, so the automaton counts those.
_SCANNED = [(r"[0-9a-f]{24,}" if kind == "hex" else pattern, fold) for kind, pattern, fold, _, _ in RULES]
SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType())])


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``secrets``: an array of ``(kind, start, end)``
    in code points, end exclusive, by start and then in the order of the
    rules.  Null and empty texts have none.  Matches of one kind do not
    overlap; those of different kinds may."""
    shared = docs.sparkSession.sparkContext.broadcast(compile_rules(_SCANNED))
    exact = [(kind, re.compile(pattern.encode(), re.IGNORECASE if fold else 0), group, least)
             for kind, pattern, fold, group, least in RULES]

    def scan(texts: pa.Array) -> list[pa.Array]:
        data, offsets = text_offsets(texts)
        # A zero byte after each text, which no rule contains, ends its matches.
        apart = np.zeros(len(data) + len(texts), np.uint8)
        apart[np.arange(len(data)) + np.repeat(np.arange(len(texts)), np.diff(offsets))] = data
        begins = offsets[:-1] + np.arange(len(texts))
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        # Characters are counted on from the stretch before, not from the start of the text.
        current, counted, before = -1, 0, 0
        for first, last in active_spans(shared.value, apart):
            row = int(np.searchsorted(begins, first, side="right")) - 1
            part = apart[first:last].tobytes()
            if row != current:
                current, counted, before = row, int(begins[row]), 0
            before += int(np.count_nonzero((apart[counted:first] & 0xC0) != 0x80))
            counted = first
            for order, (kind, rule, group, least) in enumerate(exact):
                for match in rule.finditer(part):
                    if match.end(group) - match.start(group) >= least:
                        # Rules match ASCII only; other bytes of the stretch are counted as characters.
                        start = before + _characters(part[: match.start()])
                        end = start + _characters(match.group())
                        found[row].append({"kind": kind, "start": start, "end": end, "order": order})
        for spans in found:
            spans.sort(key=lambda s: (s["start"], s["order"]))
        return [pa.array([[{k: s[k] for k in ("kind", "start", "end")} for s in spans] for spans in found],
                         pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]

    return map_texts(docs, text, docs.columns if keep is None else keep, [("secrets", T.ArrayType(SPAN))], scan)


def _characters(part: bytes) -> int:
    return sum(b & 0xC0 != 0x80 for b in part)
