"""From raw documents to a tokenised training mix.

``run`` applies the stages in order to the ``documents`` table of a folder of
tables.  A stage takes the session, the documents that the stage before it
kept, and the folder (for labels and benchmark items); what it returns is
written as Parquet and read again for the next one.  All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.contamination import find_contamination, is_contaminated
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.rows import release_shuffles, stored
from tillroll.llm.tokens import read_tokens, write_tokens
from tillroll.llm.toxicity import TOXIC, fit_toxicity, score_toxicity
from tillroll.session import fresh_dir


def _packed(docs: DataFrame) -> DataFrame:
    """Whole rows beside the text, so that no new column can replace one of
    the documents'."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_document"), F.col("text"))


def _known_by() -> Column:
    """The id of a document.  One without an id is known by its text, as a
    number above all usual ids, so that documents with an id come first."""
    by_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return F.coalesce(F.col("doc_id").cast("long"), F.when(F.col("text").isNotNull(), by_text))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not take
    for toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(_packed(docs), model, keep=["_document"]).where(F.col("score") < TOXIC).select("_document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the
    smallest id, and one row of it if several share the id.  Documents without
    an id are known by their text, and stay if no document with an id is like
    them.  Those without id and text all stay."""
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_document"), _known_by().alias("_id"), F.col("text"))
    groups = near_duplicates(named, key="_id")
    repeated = stored(groups.where(F.col("_id") != F.col("component_id")).select("_id").distinct(), "repeated-documents")
    # The list grows with the documents, so it is not broadcast.
    kept = named.select("_document", "_id").join(repeated.hint("merge"), "_id", "left_anti")
    nameless = F.when(F.col("_id").isNull(), F.monotonically_increasing_id())
    return kept.withColumn("_nameless", nameless).dropDuplicates(["_id", "_nameless"]).select("_document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are benchmark passages."""
    found = find_contamination(_packed(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), keep=["_document"])
    return found.where(~is_contaminated(F.col("hits"), F.col("n_words"))).select("_document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    named = docs.select(_known_by().alias("_id"), "text", "source")
    mix = mix_sources(named, key="_id").groupBy("_id").agg(F.max("copies").cast("int").alias("_copies"))
    mix = stored(mix.where("_copies > 0"), "mix")
    # One row for each document: too many to broadcast.
    taken = docs.join(mix.hint("merge"), _known_by().eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*[F.col(f"`{c}`") for c in docs.columns])


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files and return what they hold, a row for each
    document taken."""
    path = fresh_dir(spark, "token-files")
    write_tokens(docs, path)
    release_shuffles(spark)
    return read_tokens(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
