"""Grouping receipt ids that are probably the same paper receipt.

Two ids are linked when rows of each share the user and the total and were
purchased at most five minutes apart; clusters are the connected components
of those links.

No pairs are enumerated.  Within one (user, total, day) block the rows are
ordered by purchase time and a link between time-neighbours is enough: any
two rows within five minutes are joined through the rows between them.
Blocks of neighbouring days are bridged the same way by their last and first
rows.  Each session links its ids to its smallest id (a star, one edge per
id), bridges link the smallest ids of bridged sessions, and sessions with a
single id add nothing.  The components of that id graph are found by label
propagation with shortcuts, a few joins per round, with lineage cut at
each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import microseconds_between
from tillroll.session import shared_root


def _sessions(rows: DataFrame, gap_seconds: int) -> DataFrame:
    """Tag each row with a session: a maximal run of rows of one
    (user, total, day) block whose consecutive purchase times are at most
    ``gap_seconds`` apart."""
    block = ["user_id", "receipt_total", "_day"]
    order = Window.partitionBy(*block).orderBy("receipt_purchase_date", "receipt_id")
    gap = microseconds_between(F.lag("receipt_purchase_date").over(order), "receipt_purchase_date")
    starts = F.when(gap.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    tagged = rows.withColumn("_start", starts)
    running = Window.partitionBy(*block).orderBy("receipt_purchase_date", "receipt_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return tagged.withColumn("_session", F.sum("_start").over(running))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``(src, dst)``
    string edges: ``(node, component)`` where the component is the smallest
    node of its component.

    Each round every node takes the smallest label among itself and its
    neighbours, then the label of its label (a shortcut that halves the
    remaining distance).  Labels only decrease and stay inside their
    component, so the loop ends, exactly, when a round changes nothing.
    The label table is checkpointed each round so that lineage stays short
    and a lost executor only recomputes one round.
    """
    shared_root(edges.sparkSession)
    # Both directions and a self loop per node, from one pass over the edges.
    directed = F.explode(F.array(
        F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
        F.struct(F.col("dst").alias("a"), F.col("src").alias("b")),
        F.struct(F.col("src").alias("a"), F.col("src").alias("b")),
    ))
    both = edges.select(directed.alias("e")).select(F.col("e.a").alias("src"), F.col("e.b").alias("dst"))
    both = both.distinct().checkpoint()
    if both.limit(1).count() == 0:
        return both.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        proposed = (
            both.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("label").alias("label"))
        )
        hop = proposed.select(F.col("node").alias("label"), F.col("label").alias("label_of_label"))
        proposed = (
            proposed.join(hop, "label", "left")
            .select("node", F.least("label", F.coalesce("label_of_label", "label")).alias("label"))
            .checkpoint()
        )
        changed = proposed.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") < F.col("old")
        )
        done = changed.limit(1).count() == 0
        labels = proposed
        if done:
            return labels.withColumnRenamed("label", "component")


def duplicate_upload_clusters(receipts: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Receipt ids in clusters of two or more probable duplicates:
    ``(receipt_id, cluster_id, cluster_size)``, the cluster id being the
    smallest receipt id of the cluster."""
    gap_seconds = gap_minutes * 60
    rows = receipts.where(
        F.col("receipt_id").isNotNull() & F.col("user_id").isNotNull()
        & F.col("receipt_total").isNotNull() & F.col("receipt_purchase_date").isNotNull()
    ).select("receipt_id", "user_id", "receipt_total", "receipt_purchase_date",
             F.col("receipt_purchase_date").cast("date").alias("_day"))
    # The session table feeds the id edges, the day bridges and the pruning;
    # it is written once to the checkpoint folder instead of being
    # recomputed (and re-sorted) for each of them.
    shared_root(receipts.sparkSession)
    block = ["user_id", "receipt_total", "_day"]
    session = [*block, "_session"]
    sessions = _sessions(rows, gap_seconds).checkpoint()

    # One row per session: its smallest id (the head every other id of the
    # session links to, a star with one edge per id), its largest id and its
    # first and last purchase time.
    heads = sessions.groupBy(*session).agg(
        F.min("receipt_id").alias("head"), F.max("receipt_id").alias("tail"),
        F.min("receipt_purchase_date").alias("first_ts"), F.max("receipt_purchase_date").alias("last_ts"),
    )
    # Bridge the last session of a day to the first session of the next day
    # when their rows are close enough; both are found from the session rows.
    ends = heads.groupBy(*block).agg(
        F.min(F.struct("first_ts", "head")).alias("first"),
        F.max(F.struct("last_ts", "head")).alias("last"),
    )
    following = ends.select(
        "user_id", "receipt_total", F.date_sub("_day", 1).alias("_day"), F.col("first").alias("next_first")
    )
    bridge_edges = ends.join(following, block).where(
        microseconds_between("last.last_ts", "next_first.first_ts")
        <= F.lit(gap_seconds * 1_000_000)
    ).select(F.col("last.head").alias("src"), F.col("next_first.head").alias("dst"))
    # A session with a single id links nothing by itself (a bridge carries
    # its head), so only shared sessions contribute star edges.
    shared = heads.where(F.col("head") != F.col("tail")).select(*session, "head")
    star_edges = sessions.join(shared, session).select(F.col("receipt_id").alias("src"), F.col("head").alias("dst"))
    components = connected_components(star_edges.union(bridge_edges).where(F.col("src") != F.col("dst")))
    sized = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sized.where(F.col("cluster_size") >= 2), "component").select(
        F.col("node").alias("receipt_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
