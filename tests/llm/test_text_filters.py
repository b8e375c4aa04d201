"""Filter audits, text quality and vector codes against plain Python, on rows
made up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.test_corpus_jobs import DOCUMENT, changed, rows_of, sentence
from tillroll.llm import filter_audit, jobs, quality, vector_codes
from tillroll.llm.spans import SpanTable

SHOUTED = " ".join(w.upper() for w in sentence(31, 260).split())
TEXTS = [
    None, "", " \n\t", "one", "One $ two", "a " * 250, sentence(30, 250), sentence(30, 250), changed(sentence(30, 250), 9), SHOUTED,
    SHOUTED, "price | " * 30, "é ü ß 日本語\n" * 70, "same line\nsame line\n\n  same line\nsame line", "x" * 100_000, "wörd " * 3 + "W",
    sentence(32, 40_000), *[f"{sentence(i, 210)} #{i}" for i in range(40, 46)], "&&&", "a b c a b c", "a b\na b c\na b",
]


def saved(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def test_equal_spans_are_told_by_their_bytes(monkeypatch):
    # All hashes alike: only the comparison of bytes keeps spans apart.
    monkeypatch.setattr(SpanTable, "_hashes", lambda self: np.zeros(len(self.starts), np.uint64))
    words = [b"a", b"ab", b"a", b"abcdefgh", b"abcdefghi", b"abcdefghi", b"x" * 70, b"x" * 69 + b"y", b"x" * 70, b"", b"a"]
    ends = np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    owner = np.array([0] * 10 + [1])
    found = SpanTable(np.frombuffer(b"".join(words), np.uint8), starts, ends, owner).equal_to()
    names = [*words[:10], "in another text"]
    assert [[a == b for b in found] for a in found] == [[a == b for b in names] for a in names]


def test_filter_audit_equals_each_order_applied_in_turn(spark, scratch):
    draw = random.Random(1)
    docs = [(3 * i + 1, t, draw.choice(["en", "de", None, ""])) for i, t in enumerate(TEXTS)]
    docs += [(None, TEXTS[6], "en"), (None, TEXTS[6], "en"), (500, TEXTS[9], "de"), (500, TEXTS[9], "de"), (0, SHOUTED, "en"), (0, SHOUTED, "de")]
    labels = {key: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for key, _, _ in docs if key is not None and draw.random() < 0.7}
    saved(spark.createDataFrame([(k, t, p, "s", None) for k, t, p in docs], DOCUMENT).withColumn("failed", F.lit("clash")).repartition(4), scratch, "documents")
    marks = [(k, *v) for k, v in labels.items()] + [(None, 1, 1), (10**6, 1, 1)]
    saved(spark.createDataFrame(marks, "doc_id long, quality int, toxic int"), scratch, "labels")
    assert rows_of(jobs.filter_audit_job(spark, scratch)) == plain.filter_audit_rows(docs, labels)


def test_filter_audit_of_no_documents(spark):
    docs = spark.createDataFrame([], DOCUMENT)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).collect() == []


def test_text_measures_equal_plain_counts(spark, scratch):
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in enumerate(TEXTS * 2)], DOCUMENT).withColumn("n_words", F.lit("clash"))
    saved(docs, scratch, "documents")
    found = jobs.text_quality_job(spark, scratch).collect()
    assert len(found) == 2 * len(TEXTS)
    for row in found:
        n, chars, symbols, lines, again = plain.measure_row((TEXTS * 2)[row["doc_id"]])
        failed = n < 50 or 100 * again > 50 * n
        assert tuple(row)[1:7] == (n, chars, symbols, lines, again, failed), row["doc_id"]
        assert not (failed and row["kept"])
    saved(docs.limit(0), scratch, "none/documents")
    assert jobs.text_quality_job(spark, f"{scratch}/none").collect() == []


def test_rule_accuracies_are_found_without_labels():
    # Three good rules, one that raises false alarms on a third of the good texts, and one that knows nothing.
    draw = np.random.default_rng(6)
    good = draw.random(20_000) < 0.8
    right = np.array([[0.97, 0.95, 0.96, 0.67, 0.5], [0.9, 0.8, 0.85, 0.9, 0.5]])
    correct = draw.random((len(good), 5)) < np.where(good[:, None], right[0], right[1])
    votes = np.where(correct == good[:, None], quality.GOOD, quality.POOR)
    votes[draw.random(votes.shape) < 0.2] = 0
    kinds, of_text, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    model = quality.estimate(kinds, counts, quality.RULES[:5])
    assert abs(model.good - 0.8) < 0.03 and np.abs(model.right - right).max() < 0.05
    margin = quality._margin(model.good, model.right, kinds == quality.GOOD, kinds == quality.POOR)[of_text.ravel()]
    all_must_pass = (votes != quality.POOR).all(axis=1)
    assert np.mean((margin > 0) == good) > 0.95 > 0.7 > np.mean(all_must_pass == good)


def test_kept_texts_agree_with_labels(spark, medium_dir):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    found = [r for r in jobs.text_quality_job(spark, medium_dir).collect() if r["doc_id"] in labels and not r["base_failed"]]
    assert len(found) > 200
    assert np.mean([r["kept"] == (labels[r["doc_id"]] == 1) for r in found]) > 0.97


@pytest.mark.parametrize("spread", [3, 4000])
def test_nearest_entries_equal_a_full_search(spread):
    draw = np.random.default_rng(spread)
    book, wanted = draw.integers(-spread, spread, (200, 5)), draw.integers(-2 * spread, 2 * spread, (3000, 5))
    distances = ((wanted[:, None] - book) ** 2).sum(axis=2)
    entry, error = vector_codes.nearest_entries(wanted, book)
    assert (entry == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()


def test_vector_codes_equal_a_plain_search(spark, scratch):
    draw = np.random.default_rng(3)
    vectors = [(i, [float(np.float32(x)) for x in draw.normal(size=12)]) for i in range(5, 700)]
    vectors += [(i, vectors[0][1]) for i in range(700, 900)]
    vectors += [(1, None), (2, [None] + [0.5] * 11), (3, [float("nan")] * 12), (4, [float("-inf")] + [0.0] * 11)]
    labels = {key: draw.choice([0, 1, 2]).item() if key % 5 else None for key, _ in vectors}
    df = spark.createDataFrame([(k, v, labels[k]) for k, v in vectors], "vec_id long, embedding array<float>, label int")
    saved(df.withColumn("code", F.lit(1)).repartition(5), scratch, "embeddings")
    expected, books = plain.vector_codes(vectors)
    totals = {}
    for key, (_, error) in expected.items():
        totals[labels[key]] = totals.get(labels[key], 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert rows_of(jobs.vector_codes_job(spark, scratch)) == {(k, c, e, totals[labels[k]], digest) for k, (c, e) in expected.items()}


def test_vector_codes_of_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(1, [0.5, -0.25, 1.0]), (None, [3.0]), (2, []), (3, [1e30, 0.0, 0.0])], schema)
    books = vector_codes.fit_codebooks(few)
    coded = vector_codes.encode_vectors(few, books)
    assert {r["error"] for r in coded.collect()} == {0} and coded.count() == 4
    restored = {r["vec_id"]: r["restored"] for r in vector_codes.decode_vectors(coded, books).collect()}
    assert np.allclose(restored[1], [0.5, -0.25, 1.0, 0.0], atol=1 / 1024)
    nothing = few.limit(0)
    assert vector_codes.encode_vectors(nothing, vector_codes.fit_codebooks(nothing)).collect() == []
    assert books.read(pa.array([[0.001, -0.001]], pa.list_(pa.float32()))).tolist() == [[[1], [-2], [0], [0]]]
