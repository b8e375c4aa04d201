"""Products that users have not bought yet, ranked for each user.

A product's score is the share of users who bought it, times how much more
often than others the user buys from its category.  How far such a
preference carries is learnt from all purchases: if users bought at random,
two products of one user would share a category no more often than any two
products; the more often they do, the more a user's own history counts.

Each user is compared with few products.  The best ones that the user lacks
must be among the first ``wanted + bought`` of their category or, for
categories new to the user, of all products, so only those are looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import as_timestamp
from tillroll.operators.reports import join_items_receipts
from tillroll.session import saved

ANY_CATEGORY = "*"


def user_products(items: DataFrame, receipts: DataFrame) -> DataFrame:
    """``(user_id, barcode, category, first, last)``: what each user bought and
    when.  The category is the one most often printed for the barcode."""
    bought = join_items_receipts(
        items.where(F.col("barcode").isNotNull()).select("rewards_receipt_id", "barcode"),
        receipts.where(F.col("user_id").isNotNull() & F.col("receipt_purchase_date").isNotNull()).select(
            "receipt_id", "user_id", "receipt_purchase_date"))
    pairs = bought.groupBy("user_id", "barcode").agg(
        F.min("receipt_purchase_date").alias("first"), F.max("receipt_purchase_date").alias("last"))
    label = F.lower(F.trim("category"))
    printed = items.where(F.col("barcode").isNotNull() & (label != "")).groupBy("barcode", label.alias("category")).agg(
        F.count(F.lit(1)).alias("n"))
    usual = printed.groupBy("barcode").agg(F.min(F.struct((-F.col("n")).alias("less"), "category")).getField("category").alias("category"))
    return pairs.join(usual, "barcode", "left").na.fill("", ["category"]).select("user_id", "barcode", "category", "first", "last")


def preference_strength(in_category: DataFrame) -> float:
    """How many purchases the habits of all users weigh against those of one
    user, from ``(user_id, category, n)``; infinite if users have no
    preferences of their own.

    With ``m`` as that weight, two products of one user share a category with
    probability ``(m * s + 1) / (m + 1)``, ``s`` being the probability for any
    two products.
    """
    users = in_category.groupBy("user_id").agg(F.sum("n").alias("all"), F.sum(F.col("n") * (F.col("n") - 1)).alias("alike"))
    own = users.where(F.col("all") > 1).agg(F.avg(F.col("alike") / (F.col("all") * (F.col("all") - 1)))).first()[0]
    sizes = in_category.groupBy("category").agg(F.sum("n").cast("double").alias("n"))
    any_two = sizes.agg(F.sum(F.col("n") * F.col("n")) / (F.sum("n") * F.sum("n"))).first()[0]
    return max((1 - own) / (own - any_two), 0.01) if own is not None and own > any_two else float("inf")


def recommend_products(bought: DataFrame, wanted: int = 10, strength: float | None = None) -> DataFrame:
    """``(user_id, rank, barcode, score)``: for each user of ``bought`` (the
    columns of :func:`user_products`) the ``wanted`` best products that
    others bought and the user did not, fewer only if there are no more.

    ``strength`` is the result of :func:`preference_strength`; infinity ranks
    by the number of buyers alone.  Ties go to the smaller barcode.
    """
    pairs = saved(bought.select("user_id", "barcode", "category"), "user-products")
    in_category = saved(pairs.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("n")), "user-categories")
    if strength is None:
        strength = preference_strength(in_category)
    n_users = in_category.select("user_id").distinct().count()

    products = pairs.groupBy("barcode", "category").agg((F.count(F.lit(1)) / F.lit(n_users)).alias("popularity"))
    popular = Window.partitionBy("list").orderBy(F.desc("popularity"), "barcode")
    lists = products.withColumn("list", F.explode(F.array("category", F.lit(ANY_CATEGORY)))).select(
        "list", "barcode", "popularity", F.row_number().over(popular).alias("place"))

    sizes = in_category.groupBy("category").agg(F.sum("n").alias("_n"))
    # One row for each category.
    share = sizes.withColumn("share", F.col("_n") / F.sum("_n").over(Window.partitionBy(F.lit(0)))).drop("_n")
    totals = in_category.groupBy("user_id").agg(F.sum("n").alias("n"))
    if strength == float("inf"):
        asked = totals.select("user_id", F.lit(ANY_CATEGORY).alias("list"), "n", F.lit(1.0).alias("liking"))
    else:
        def liking(expected):
            return expected * strength / (F.col("all") + strength)

        known = in_category.join(share, "category").join(totals.withColumnRenamed("n", "all"), "user_id").select(
            "user_id", F.col("category").alias("list"), "n", liking(1 + F.col("n") / (strength * F.col("share"))).alias("liking"))
        asked = known.unionByName(totals.withColumn("all", F.col("n")).select(
            "user_id", F.lit(ANY_CATEGORY).alias("list"), "n", liking(F.lit(1.0)).alias("liking")))
    places = asked.withColumn("place", F.explode(F.sequence(F.lit(1), F.col("n").cast("int") + wanted)))
    found = places.join(lists, ["list", "place"]).select("user_id", "barcode", (F.col("popularity") * F.col("liking")).alias("score"))
    # Products that the user has are found here too, and dropped with their marks.
    new = found.unionByName(pairs.select("user_id", "barcode", F.lit(float("inf")).alias("score"))).groupBy("user_id", "barcode").agg(
        F.max("score").alias("score")).where(F.col("score") < float("inf"))
    best = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "barcode"))
    return new.withColumn("rank", best).where(F.col("rank") <= wanted).select("user_id", "rank", "barcode", "score")


def recommend_from(items: DataFrame, receipts: DataFrame, until: str = "2021-04-01", wanted: int = 10) -> DataFrame:
    """Recommendations learnt from purchases before ``until``."""
    return recommend_products(user_products(items, receipts).where(F.col("first") < as_timestamp(until)), wanted)


def recommendation_hits(items: DataFrame, receipts: DataFrame, until: str = "2021-04-01", wanted: int = 10) -> DataFrame:
    """``(method, n_recommended, n_hits)``: how many recommendations learnt
    before ``until`` were bought from then on, with users' own preferences
    (``personal``) and for the products with the most buyers (``popular``)."""
    bought = saved(user_products(items, receipts), "dated-products")
    earlier, later = bought.where(F.col("first") < as_timestamp(until)), bought.where(F.col("last") >= as_timestamp(until))
    lists = recommend_products(earlier, wanted).withColumn("method", F.lit("personal")).unionByName(
        recommend_products(earlier, wanted, float("inf")).withColumn("method", F.lit("popular")))
    hits = later.select("user_id", "barcode", F.lit(1).alias("_hit"))
    return lists.join(hits, ["user_id", "barcode"], "left").groupBy("method").agg(
        F.count(F.lit(1)).alias("n_recommended"), F.count("_hit").alias("n_hits"))
