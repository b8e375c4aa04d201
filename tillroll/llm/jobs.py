"""The jobs of this package over a folder of tables: ``documents``,
``embeddings``, ``pages``, ``benchmark`` and ``labels`` as Parquet.

Each job applies one operator with its production settings to a whole table
and returns one row for each document, page or found pair, with digests in
place of long texts and lists so that results can be compared.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (contamination, filter_audit, language, mixing, near_duplicates, pages, quality, repeats, search,
                          secrets, tokens, toxicity, vector_codes)
from tillroll.llm.language import in_fold
from tillroll.llm.rows import release_shuffles, stored
from tillroll.session import fresh_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th id."""
    vectors = _table(spark, tables_dir, "embeddings")
    return search.top_inner_products(vectors, F.col("vec_id") % 20 == 0)


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of the secrets in each document."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"), keep=["doc_id"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = contamination.find_contamination(_table(spark, tables_dir, "documents"),
                                             _table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.is_contaminated(F.col("hits"), F.col("n_words")).alias("contaminated"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a third of them is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = toxicity.fit_toxicity(docs.where(~held_out), _table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    mix = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a fifth of them is held out from
    training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    found = pages.extract_main_text(_table(spark, tables_dir, "pages"), keep=["page_id", "url"])
    return found.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read them back."""
    path = fresh_dir(spark, "token-files")
    tokens.write_tokens(_table(spark, tables_dir, "documents"), path)
    release_shuffles(spark)
    return tokens.read_tokens(spark, path)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, by shingles of two words; the one
    with the smallest id of each group is kept."""
    found = near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=2)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 20 words that occur earlier."""
    found = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove in each of their 120 orders, by language."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def text_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents worth keeping: 50 words or more, at most half of them in
    repeated windows, and more likely good than poor by the votes of all
    rules."""
    # The measures are small; the texts are read once.
    measured = stored(quality.measure_texts(_table(spark, tables_dir, "documents"), keep=["doc_id"]), "text-measures")
    model = quality.fit_rules(measured)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & (quality.good_chance(model) >= 0.5)).alias("kept"))


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-byte code for each vector, with its error and that of all
    vectors of its label."""
    vectors = _table(spark, tables_dir, "embeddings")
    books = vector_codes.fit_codebooks(vectors)
    coded = stored(vector_codes.encode_vectors(vectors, books, keep=["vec_id", "label"]), "vector-codes")
    # Stored, so that the join is planned by the measured size.
    totals = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
