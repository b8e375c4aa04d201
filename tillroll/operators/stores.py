"""Matching store-name spellings to chains.

Receipts print the same chain as ``Maple Grocer``, ``MAPLE GROCER``,
``Maple Grocer  `` or ``Maple Grocer #STORE CLOSING SALE ...`` (a long junk
suffix).  A spelling is reduced to its words (letters and digits, lower
case); its chain is the shortest spelling seen on receipts whose words are
a leading run of its own words.  The work runs on the distinct spellings,
one row each, after a single aggregation over the receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def name_words(name) -> F.Column:
    """The words of a store name: lower-cased runs of letters and digits."""
    name = F.col(name) if isinstance(name, str) else name
    cleaned = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", " "))
    return F.when(cleaned == "", F.array().cast("array<string>")).otherwise(F.split(cleaned, " "))


def store_name_matches(receipts: DataFrame, min_receipts: int = 1) -> DataFrame:
    """One row per raw store-name spelling: ``store_name``, ``chain`` (the
    words of the chain's shortest spelling), ``chain_name`` (the chain's most
    common raw spelling), ``n_receipts`` and ``n_chain_receipts``.

    Only spellings on at least ``min_receipts`` receipts can name a chain.
    """
    spellings = (
        receipts.where(F.col("store_name").isNotNull())
        .groupBy("store_name")
        .agg(F.count(F.lit(1)).alias("n_receipts"))
        .withColumn("words", name_words("store_name"))
        .where(F.size("words") > 0)
    )
    chains = (
        spellings.where(F.col("n_receipts") >= min_receipts)
        .select(F.md5(F.array_join("words", " ")).alias("run")).distinct()
    )
    # Every leading run of a spelling's words, joined against the complete
    # spellings.  Runs and spellings stand for themselves as digests, so that
    # a long name takes room in proportion to its words.
    runs = spellings.select(
        F.md5("store_name").alias("name"),
        F.posexplode(F.transform(F.sequence(F.lit(1), F.size("words")),
                                 lambda n: F.md5(F.array_join(F.slice("words", 1, n), " ")))).alias("before", "run"),
    )
    shortest = runs.join(chains, "run").groupBy("name").agg((F.min("before") + 1).alias("chain_words"))
    matched = spellings.join(shortest, F.md5("store_name") == F.col("name")).select(
        "store_name", "n_receipts", F.array_join(F.slice("words", F.lit(1), F.col("chain_words")), " ").alias("chain"))
    per_chain = Window.partitionBy("chain")
    ranked = Window.partitionBy("chain").orderBy(F.col("n_receipts").desc(), F.col("store_name").asc())
    return matched.select(
        "store_name", "chain",
        F.first("store_name").over(ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("chain_name"),
        "n_receipts",
        F.sum("n_receipts").over(per_chain).alias("n_chain_receipts"),
    )


def chain_totals(receipts: DataFrame) -> DataFrame:
    """Receipt totals, receipts and distinct users per store chain, with
    every spelling of a chain counted under the chain's common name.

    The spelling table has one row per distinct store name, so joining it
    back to the receipts is a join against a small, measured side.
    """
    matches = store_name_matches(receipts).select("store_name", "chain", "chain_name")
    return (
        receipts.join(matches, "store_name", "inner")
        .groupBy("chain", "chain_name")
        .agg(
            F.sum("receipt_total").alias("total"),
            F.count(F.lit(1)).alias("n_receipts"),
            F.countDistinct("user_id").alias("n_users"),
            F.countDistinct("store_name").alias("n_spellings"),
        )
        .orderBy(F.col("total").desc_nulls_last(), F.col("chain").asc())
    )
