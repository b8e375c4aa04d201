"""Near-duplicate documents, found with an LSH forest of MinHash signatures.

A document's set holds its word shingles.  Documents with equal sets are one
node.  Each of several trees sorts the nodes by its own sequence of minhashes,
so that similar sets tend to share a long beginning.  Neighbours in this order
with a common beginning are candidates.

Candidates are confirmed on the full sets.  Pairs within one component need no
comparison, so in each of a few rounds a node meets only its most similar
neighbour outside its component; this joins all but a few of the groups.  The
trees are then sorted again, with only the nodes that still had such a
neighbour.  The last time, all neighbours in different components are compared,
but for those in one crowd.

Where many texts share a template, more nodes have a common beginning than are
neighbours.  Such a crowd can hold links that no tree shows.  If its nodes are
not all in one component by then, each set is written as its difference from
the shingles that most of the crowd has.  Sets with small differences are alike
and need no search; any other link shares some of its differences, and is found
by a prefix filter over these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.rows import map_texts, pieces, ship_package, stored
from tillroll.llm.words import LOWER_CASE, WHITE_SPACE, mixed, random_words, split_words, word_hashes

TREES = 12
DEPTH = 8
LEAST_DEPTH = 3
NEIGHBOURS = 6
# Shingles are counted in so many buckets to tell rare ones from common ones.
BUCKETS = 1 << 18
HASHES = TREES * DEPTH
# Rounds in which each node is compared with one other before all are.
ROUNDS = 2
# Estimated similarities are up to four standard errors below the true one.
ESTIMATE_SLACK = 4 * (0.16 / HASHES) ** 0.5


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``size`` words of all texts, in order of text
    and value, and where each text's begin (one entry more than texts).  A
    text with fewer words has all of them as its one shingle."""
    words = split_words(texts, WHITE_SPACE, LOWER_CASE)
    hashes, counts = word_hashes(words), words.counts
    number = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(texts)), number)
    at = words.first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    length = np.minimum(counts[owner], size)
    found = length.astype(np.uint64)
    for i in range(size):
        inside = i < length
        found[inside] = mixed(found[inside] * np.uint64(0x9E3779B97F4A7C15) + hashes[at[inside] + i])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    return found, np.searchsorted(owner, np.arange(len(texts) + 1))


def signatures(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``HASHES`` minhashes of each set; all ones for an empty one."""
    out = np.full((len(first) - 1, HASHES), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        short = (found >> np.uint64(32)).astype(np.uint32)
        seeds = random_words(HASHES, 11)
        for i in range(HASHES):
            flip, factor = np.uint32(seeds[i] >> np.uint64(32)), np.uint32(seeds[i] & np.uint64(0xFFFFFFFF)) | np.uint32(1)
            out[full, i] = np.minimum.reduceat((short ^ flip) * factor, first[full])
    return out


def _describe(texts: pa.Array, size: int) -> list[pa.Array]:
    found, first = shingle_sets(texts, size)
    sums = [np.concatenate(([np.uint64(0)], np.cumsum(mixed(found ^ np.uint64(s)), dtype=np.uint64))) for s in (1, 2)]
    ids = [(s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums]
    hashes = signatures(found, first)
    return [pa.array(np.diff(first)), *map(pa.array, ids), pa.array([row.tobytes() for row in hashes], pa.binary())]


# Rows of three kinds: a pair, with the components ``a`` and ``b`` of its ends
# (``dst`` is set); a member of a crowd (``order`` alone is set); and a node at
# the end of a partition (``short`` is set, ``a`` is its component, ``b`` what it
# was compared with).
_FOUND = pa.schema([("node", pa.int64()), ("src", pa.int64()), ("dst", pa.int64()), ("a", pa.int64()), ("b", pa.int64()),
                    ("alike", pa.float64()), ("tie", pa.int64()), ("tree", pa.int32()), ("order", pa.binary()), ("short", pa.binary())])
_FOUND_TYPES = ("node long, src long, dst long, a long, b long, alike double, tie long, tree int, order binary, short binary")


def _found(n: int, **columns) -> pa.RecordBatch:
    """``n`` rows of ``_FOUND``; columns that are not given are null."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _FOUND], schema=_FOUND)


def _neighbours(least: float, every: bool):
    """A function over nodes sorted by tree and minhashes that returns pairs
    of neighbours in different components (all that are not in one crowd if
    ``every``, else the most similar one of each node), the nodes whose common
    beginning reaches beyond their neighbours, and the first and last nodes of
    each partition, whose neighbours may be in another one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = pa.Table.from_batches([batch])
            if before is None:
                yield edge(new.slice(0, NEIGHBOURS + 1))
            both = new if before is None else pa.concat_tables([before, new]).combine_chunks()
            old = len(both) - len(new)
            tree, node, component, tried = (both.column(c).to_numpy() for c in ("tree", "node", "component", "tried"))
            order = np.frombuffer(b"".join(both.column("order").to_pylist()), ">u2").reshape(len(both), DEPTH)
            short = np.frombuffer(b"".join(both.column("short").to_pylist()), np.uint8).reshape(len(both), HASHES)
            met = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            crowded = np.zeros(len(both), bool)
            for apart in range(1, min(NEIGHBOURS + 1, len(both) - 1) + 1):
                left = np.arange(max(0, old - apart), len(both) - apart)
                left = left[(order[left, :LEAST_DEPTH] == order[left + apart, :LEAST_DEPTH]).all(axis=1)]
                left = left[(tree[left] == tree[left + apart]) & (node[left] != node[left + apart])]
                right = left + apart
                if apart > NEIGHBOURS:
                    crowd = np.union1d(left, right)
                    crowded[crowd] = True
                    yield _found(len(crowd), node=node[crowd], tree=tree[crowd],
                                 order=[row.tobytes() for row in order[crowd, :LEAST_DEPTH]])
                    continue
                open_ = (component[left] != component[right]) & (tried[left] != node[right]) & (tried[right] != node[left])
                left, right = left[open_], right[open_]
                alike = (short[left] == short[right]).mean(axis=1)
                met.append((left[alike >= least], right[alike >= least], alike[alike >= least]))
            left, right, alike = (np.concatenate(x) for x in zip(*met))
            if every:
                # The search of crowds finds the links within them.
                apart = ~(crowded[left] & crowded[right])
                left, right, alike = left[apart], right[apart], alike[apart]
            swap = node[left] > node[right]
            left, right = np.where(swap, right, left), np.where(swap, left, right)
            # Among equally similar pairs any will do; a hash keeps one node
            # from becoming the partner of thousands.
            tie = mixed(node[left].view(np.uint64) ^ mixed(node[right].view(np.uint64))).view(np.int64)
            pair, owner = np.arange(len(left)), node[left]
            if not every:
                pair, owner = np.tile(pair, 2), np.concatenate([node[left], node[right]])
                best = np.lexsort((tie[pair], alike[pair], owner))
                best = best[np.append(owner[best][1:] != owner[best][:-1], True)[:len(best)]]
                pair, owner = pair[best], owner[best]
            left, right = left[pair], right[pair]
            yield _found(len(pair), node=owner, src=node[left], dst=node[right], a=component[left], b=component[right],
                         alike=alike[pair], tie=tie[pair])
            before = both.slice(max(0, len(both) - NEIGHBOURS - 1))
        if before is not None:
            yield edge(before)

    def edge(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        node, a, b, tree, order, short = (rows.column(c).combine_chunks() for c in ("node", "component", "tried", "tree", "order", "short"))
        return _found(len(rows), node=node, a=a, b=b, tree=tree, order=order, short=short)

    return run


def forest_neighbours(nodes: DataFrame, similarity: float, every: bool = False) -> DataFrame:
    """Pairs and crowds, as ``_FOUND`` has them, of the rows ``(node,
    component, tried, signature)``.  ``tried`` is a node that this one need not
    meet again, or the node itself."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                some = batch.slice(at, 4096)
                hashes = np.frombuffer(b"".join(some.column(3).to_pylist()), np.uint32).reshape(-1, HASHES)
                short = pa.array([row.tobytes() for row in (hashes & 0xFF).astype(np.uint8)], pa.binary())
                for tree in range(TREES):
                    order = (hashes[:, tree * DEPTH: (tree + 1) * DEPTH] >> 8 & 0xFFFF).astype(">u2")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), tree, np.int32)), pa.array([row.tobytes() for row in order], pa.binary()),
                         *[some.column(i) for i in range(3)], short], ["tree", "order", "node", "component", "tried", "short"])

    find = _neighbours(similarity - ESTIMATE_SLACK, every)
    forest = nodes.select("node", "component", "tried", "signature").mapInArrow(
        plant, "tree int, order binary, node long, component long, tried long, short binary")
    found = stored(forest.repartitionByRange("tree", "order", "node").sortWithinPartitions("tree", "order", "node")
                   .mapInArrow(find, _FOUND_TYPES), "forest-neighbours")
    # A few nodes from the ends of each partition, to be compared across them.
    ends = found.where("short is not null").select(
        "tree", "order", "node", F.col("a").alias("component"), F.col("b").alias("tried"), "short").distinct()
    across = ends.repartition(1).sortWithinPartitions("tree", "order", "node").mapInArrow(find, _FOUND_TYPES)
    return found.unionByName(stored(across, "forest-neighbours")).where("short is null")


def nearest_pairs(found: DataFrame) -> DataFrame:
    """``(node, src, dst, a, b)``: the most similar pair of each node."""
    best = F.max(F.struct("alike", "tie", "src", "dst", "a", "b")).alias("best")
    return stored(found.where("dst is not null").groupBy("node").agg(best).select(
        "node", "best.src", "best.dst", "best.a", "best.b"), "nearest")


def divided_crowds(crowds: DataFrame, found: DataFrame) -> DataFrame:
    """``(node, component, stray, heads)``: the nodes of all crowds that hold
    several components, and the least node of each of their crowds.  A node is a
    stray if it is outside the most frequent component of one of its crowds: of
    two nodes of a crowd that are in different components, one at least is a
    stray."""
    members = stored(crowds.join(found.hint("merge"), "node", "left").select(
        "tree", "order", "node", F.coalesce("component", "node").alias("component")), "crowds")
    divided = members.groupBy("tree", "order").agg(
        F.mode("component").alias("most"), F.min("component").alias("_a"), F.max("component").alias("_b"),
        F.min("node").alias("head")).where("_a < _b")
    return members.join(divided.hint("merge"), ["tree", "order"]).groupBy("node", "component").agg(
        F.bool_or(F.col("component") != F.col("most")).alias("stray"), F.collect_set("head").alias("heads"))


def crowd_regions(divided: DataFrame) -> DataFrame:
    """``(node, region)``: crowds with a node in common are one region.  Only the
    heads of crowds are linked, as many nodes are in the same few crowds."""
    head = F.array_min("heads")
    joined = components(divided.select(head.alias("src"), F.explode("heads").alias("dst")).distinct())
    return stored(divided.select("node", head.alias("head")).join(joined.withColumnRenamed("node", "head").hint("merge"), "head").select(
        "node", F.col("component").alias("region")), "regions")


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of each entry of a column of lists of numbers."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def crowd_differences(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``(region, node, stray, room, weight, rest)`` for the rows ``(region,
    node, stray, text)``.

    The core of a region is what more than half of its sets hold; it is no
    longer than two sets.  ``rest`` has the shingles that a set lacks of the
    core or has besides it.  With 100 for each one lacked and ``percent`` for
    each one more as ``weight``, two sets that share ``g`` entries of their
    rests are similar if ``weight + weight <= room + (100 + percent) * g``.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in pieces(batch, 1):
                found, first = shingle_sets(some.column(1), size)
                owner = pa.array(np.repeat(np.arange(len(some)), np.diff(first)))
                yield pa.RecordBatch.from_arrays([some.column(0).take(owner), pa.array(found.view(np.int64))], ["region", "shingle"])

    held = texts.select("region", "text").mapInArrow(spread, "region long, shingle long").groupBy("region", "shingle").count()
    regions = stored(texts.groupBy("region").agg(F.count(F.lit(1)).alias("nodes")), "regions")
    cores = stored(held.join(regions, "region").where("2 * count > nodes").groupBy("region").agg(
        F.collect_list("shingle").alias("core")), "cores")

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in pieces(batch, 3):
                found, first = shingle_sets(some.column(3), size)
                of_core, core = _lists(some.column(4))
                owner = np.concatenate([np.repeat(np.arange(len(some)), np.diff(first)), of_core])
                value, lacked = np.concatenate([found, core]), np.arange(len(owner)) >= len(found)
                order = np.lexsort((value, owner))
                owner, value, lacked = owner[order], value[order], lacked[order]
                both = (value[1:] == value[:-1]) & (owner[1:] == owner[:-1])
                alone = ~(np.append(both, False) | np.append(False, both)[:len(owner)])[:len(owner)]
                owner, value, lacked = owner[alone], value[alone], lacked[alone]
                weight = np.bincount(owner, np.where(lacked, 100, percent), len(some)).astype(np.int64)
                room = (100 - percent) * np.bincount(of_core, minlength=len(some))
                ends = np.searchsorted(owner, np.arange(len(some) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*[some.column(i) for i in range(3)], pa.array(room), pa.array(weight),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(value.view(np.int64)))],
                    ["region", "node", "stray", "room", "weight", "rest"])

    return stored(texts.join(cores, "region", "left").select("region", "node", "stray", "text", "core").mapInArrow(
        differ, "region long, node long, stray boolean, room long, weight long, rest array<long>"), "crowd-differences")


def central_links(sets: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The least weight of each region, and ``(src, dst)``: the components of
    sets that are similar to the set with this weight whatever their rests are.
    Any two sets of which this can be said are both linked with it."""
    least = stored(sets.groupBy("region").agg(F.min(F.struct("weight", "node")).alias("least")).select(
        "region", F.col("least.weight").alias("least"), F.col("least.node").alias("centre")), "region-centres")
    near = sets.join(least, "region").where("weight + least <= room and node != centre").select("node", "centre")
    middle = members.select(F.col("node").alias("centre"), F.col("component").alias("dst"))
    links = near.join(members.hint("merge"), "node").join(stored(least.select("centre").join(middle, "centre"), "region-centres"), "centre")
    return least, links.where("component != dst").select(F.col("component").alias("src"), "dst").distinct()


def crowded_pairs(sets: DataFrame, least: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``(src, dst, a, b)``: all other pairs of a region that can be similar,
    are in different components ``a`` and ``b`` and have a stray.

    They share entries of their rests.  These are put in one order, rare ones
    first.  Of two similar sets, the beginnings that remain without the least
    possible overlap have an entry in common.  This holds for any order, so
    counts of buckets will do.  The set of less weight needs the shorter
    beginning.
    """

    def buckets(region: np.ndarray, value: np.ndarray) -> np.ndarray:
        return (mixed(value ^ mixed(region.view(np.uint64))) % np.uint64(BUCKETS)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            owner, value = _lists(batch.column(1))
            total += np.bincount(buckets(batch.column(0).to_numpy()[owner], value), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = sets.select("region", "rest").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(BUCKETS, np.int64)
    common[counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batches:
            region, weight, room, least = (some.column(i).to_numpy() for i in (0, 4, 5, 6))
            owner, value = _lists(some.column(7))
            order = np.lexsort((value, common[buckets(region[owner], value)], owner))
            value, n = value[order], np.bincount(owner, minlength=len(some))
            place, n = np.arange(len(owner)) - (np.cumsum(n) - n)[owner], n[owner]
            # Pairs that need not share an entry are linked already.
            shared, more = (np.maximum(1, -((room - weight - w) // (100 + percent)))[owner] for w in (least, weight))
            kept = place <= n - shared
            owner = pa.array(owner[kept])
            yield pa.RecordBatch.from_arrays(
                [*[some.column(i).take(owner) for i in range(6)], pa.array(value[kept].view(np.int64)),
                 pa.array((n - place)[kept]), pa.array((place <= n - more)[kept])],
                ["region", "node", "component", "stray", "weight", "room", "entry", "remaining", "short"])

    begun = stored(sets.join(least, "region").join(members.hint("merge"), "node").select(
        "region", "node", "component", "stray", "weight", "room", "least", "rest").mapInArrow(
        begin, "region long, node long, component long, stray boolean, weight long, room long, entry long, remaining long, short boolean"),
        "rare-differences")

    def meet(small: DataFrame, large: DataFrame) -> DataFrame:
        # At their first common entry, this many can still be shared.
        return small.where("short").alias("a").join(large.alias("b").hint("merge"), F.expr(
            "a.entry = b.entry and a.region = b.region and a.component != b.component"
            " and (a.weight < b.weight or a.weight = b.weight and a.node < b.node)"
            f" and a.weight + b.weight <= a.room + {100 + percent} * least(a.remaining, b.remaining)")).select(
            F.col("a.node").alias("src"), F.col("b.node").alias("dst"), F.col("a.component").alias("a"), F.col("b.component").alias("b"))

    return meet(begun.where("stray"), begun).union(meet(begun.where("not stray"), begun.where("stray"))).distinct()


def confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``(src, dst)``: the components of those pairs ``(src, dst, a, b)`` whose
    full sets share at least ``percent`` percent of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in pieces(batch, 2):
                left, left_first = shingle_sets(some.column(2), size)
                right, right_first = shingle_sets(some.column(3), size)
                # Both sets of a pair side by side: what they share occurs twice.
                owner = np.concatenate([np.repeat(np.arange(len(some)), np.diff(f)) for f in (left_first, right_first)])
                both = np.concatenate([left, right])
                order = np.lexsort((both, owner))
                both, owner = both[order], owner[order]
                twice = (both[1:] == both[:-1]) & (owner[1:] == owner[:-1])
                shared = np.bincount(owner[1:][twice], minlength=len(some))
                union = np.diff(left_first) + np.diff(right_first) - shared
                good = pa.array((100 * shared >= percent * union) & (union > 0))
                yield pa.RecordBatch.from_arrays([some.column(0).filter(good), some.column(1).filter(good)], ["src", "dst"])

    # Pairs and texts both grow with the documents: neither is broadcast.
    left = texts.select(F.col("node").alias("src"), F.col("text").alias("left")).hint("merge")
    right = texts.select(F.col("node").alias("dst"), F.col("text").alias("right")).hint("merge")
    joined = pairs.select("src", "dst", "a", "b").join(left, "src").join(right, "dst").select("a", "b", "left", "right")
    return joined.mapInArrow(compare, "src long, dst long").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for all linked nodes: the smallest node that can
    be reached.

    In each round a node takes the smallest of its neighbours and itself as its
    label, and then the label of that label, until nothing changes.  Links
    between different labels are the links of the next round.  At most half of
    the nodes remain each time, so all rounds together join few more rows than
    the first.  Their tables are stored, so Spark can split large components
    when it joins them, and a lost executor repeats one round at most.
    """
    links, rounds = stored(links.select("src", "dst").distinct(), "links"), []
    while not rounds or not links.isEmpty():
        both = links.union(links.select("dst", "src"))
        labels = stored(both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.col("src")).alias("component")), "labels")
        changed = True
        while changed:
            further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
            labels = stored(labels.join(further, "component").select(
                "node", F.col("further").alias("component"), (F.col("further") < F.col("component")).alias("changed")), "labels")
            changed = not labels.where("changed").isEmpty()
        rounds.append(labels.select("node", "component"))
        ends = [labels.select(F.col("node").alias(end), F.col("component").alias(f"_{end}")) for end in ("src", "dst")]
        links = stored(links.join(ends[0], "src").join(ends[1], "dst").where("_src != _dst").select(
            F.least("_src", "_dst").alias("src"), F.greatest("_src", "_dst").alias("dst")).distinct(), "links")
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("later"))
        found = stored(rounds.pop().join(later, "component", "left").select(
            "node", F.coalesce("later", "component").alias("component")), "labels")
    return found


def joined_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)`` once ``links`` between components are followed."""
    if links.isEmpty():
        return members
    found = components(links).select(F.col("node").alias("component"), F.col("component").alias("_joined"))
    return stored(members.join(found.hint("merge"), "component", "left").select(
        "node", F.coalesce("_joined", "component").alias("component")), "members")


def linked_components(nodes: DataFrame, nearest: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``(node, component)`` for the nodes that have a candidate, ``nearest``
    being the first one of each: all candidates in different components have
    been compared."""
    # At first every node is a component of its own.
    members = nearest.select("node", F.col("node").alias("component"))
    compared = []
    for turn in range(1, ROUNDS + 1):
        pairs = nearest.select("src", "dst", "a", "b").distinct()
        members = joined_components(members, stored(confirm(pairs, texts, size, percent), "links"))
        compared.append(pairs.select("src", "dst"))
        # Nodes without a neighbour outside their component will not get one.
        tried = nearest.select("node", F.when(F.col("node") == F.col("src"), F.col("dst")).otherwise(F.col("src")).alias("tried"))
        open_nodes = stored(nodes.join(tried.hint("merge"), "node").join(members.hint("merge"), "node"), "open-nodes")
        found = forest_neighbours(open_nodes, percent / 100, every=turn == ROUNDS)
        if turn < ROUNDS:
            nearest = nearest_pairs(found)
    rest = found.where("dst is not null").select("src", "dst", "a", "b").distinct()
    for pairs in compared:
        rest = rest.join(pairs.hint("merge"), ["src", "dst"], "left_anti")
    return joined_components(members, stored(confirm(stored(rest, "apart"), texts, size, percent), "links"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id)``: a row for each document, with the
    smallest id of the documents that links connect it to, itself included.

    Documents are linked if their sets share at least ``percent`` percent of
    their union.  Null texts and texts without words have no set and no link.
    Rows that share an id are linked.  A null id is linked with nothing and
    has no component.
    """
    ship_package(docs.sparkSession)
    ids = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    fields = [("n_shingles", T.LongType()), ("set_a", T.LongType()), ("set_b", T.LongType()), ("signature", T.BinaryType())]
    sets = stored(map_texts(ids, "text", ["node"], fields, lambda t: _describe(t, shingle_words)), "shingle-sets")
    usable = sets.where("n_shingles > 0 and node is not null")
    classes = stored(usable.groupBy("set_a", "set_b").agg(F.min("node").alias("first")), "equal-sets")
    firsts = classes.select(F.col("first").alias("node")).distinct()
    nodes = stored(usable.select("node", "signature").join(firsts.hint("merge"), "node").dropDuplicates(["node"]), "distinct-sets")
    own = F.col("node")
    neighbours = forest_neighbours(nodes.select("node", own.alias("component"), own.alias("tried"), "signature"), percent / 100)
    nearest = nearest_pairs(neighbours)
    crowds = neighbours.where("dst is null").select("tree", "order", "node")
    wanted = nearest.select("node").union(crowds.select("node")).distinct()
    texts = stored(ids.where("text is not null").join(wanted.hint("merge"), "node"), "candidate-texts")

    found = linked_components(nodes, nearest, texts, shingle_words, percent)
    divided = stored(divided_crowds(crowds, found), "divided-crowds")
    if not divided.isEmpty():
        # Nodes of crowds that are in no candidate pair are components of their own.
        found = stored(found.union(divided.select("node", "component").join(found.select("node").hint("merge"), "node", "left_anti")), "members")
        regions = crowd_regions(divided)
        crowded = stored(texts.join(divided.select("node", "stray").hint("merge"), "node").join(regions.hint("merge"), "node"), "crowded-texts")
        rests = crowd_differences(crowded, shingle_words, percent)
        least, links = central_links(rests, found)
        found = joined_components(found, stored(links, "links"))
        apart = stored(crowded_pairs(rests, least, found, percent), "crowded-pairs")
        found = joined_components(found, stored(confirm(apart, texts, shingle_words, percent), "links"))

    named = stored(classes.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("_component")), "components")
    joined = sets.join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("node"))
    return joined.select(F.col("node").alias(key), "n_shingles",
                         F.when(F.col("node").isNotNull(), component).alias("component_id"))
