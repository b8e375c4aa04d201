"""Token files: the ids of all texts, entropy-coded for parallel reading.

Texts are sorted by key over all files, tokenised, and an end id is added to
each.  A file row is a segment of whole texts.  Its ids are cut into blocks,
which an asymmetric numeral system codes side by side: all blocks share the
segment's table of id frequencies, but each has its own state, so a reader can
begin at any of them.  A segment holds, for each block, the state and the
place of its first word (the checkpoint) and a checksum of its ids.

Segments are cells of a Parquet table, so that Spark commits them whole, on
any storage, and a repeated task leaves no second copy.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import pieces, ship_package

BLOCK_IDS = 1024
SEGMENT_IDS = 2 << 20
# Frequencies add up to 2**SHARE_BITS; states stay from LOWEST to 2**63.
SHARE_BITS = 20
LOWEST = 1 << 31
MAGIC = b"TRANS001"
CACHED_WORDS = 700_000
_WORD = np.uint64(32)


def id_shares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, each at least 1, as shares of
    ``2**SHARE_BITS``."""
    counts = np.bincount(ids)
    present = np.flatnonzero(counts)
    if len(present) > 1 << (SHARE_BITS - 1):
        raise ValueError(f"a segment has {len(present)} different ids, more than this format can hold")
    shares = np.maximum(1, counts[present].astype(np.int64) * (1 << SHARE_BITS) // len(ids))
    excess = int(shares.sum()) - (1 << SHARE_BITS)
    if excess < 0:
        shares[shares.argmax()] -= excess
    while excess > 0:
        # Take what was added for rare ids from the frequent ones in turn.
        order = np.argsort(-shares, kind="stable")[:excess]
        order = order[shares[order] > 1]
        shares[order] -= 1
        excess -= len(order)
    return present.astype(np.uint32), shares.astype(np.uint32)


def pack_ids(ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """A segment of the texts with these ``lengths`` (of ``ids``)."""
    present, shares = id_shares(ids)
    first = np.cumsum(shares, dtype=np.uint64) - shares
    blocks = -(-len(ids) // BLOCK_IDS)
    grid = np.zeros(blocks * BLOCK_IDS, np.int64)
    rank = np.zeros(int(present[-1]) + 1, np.int64)
    rank[present] = np.arange(len(present))
    grid[: len(ids)] = rank[ids]
    grid = np.ascontiguousarray(grid.reshape(blocks, BLOCK_IDS).T)
    tail = len(ids) - (blocks - 1) * BLOCK_IDS
    state = np.full(blocks, LOWEST, np.uint64)
    words = np.zeros((BLOCK_IDS, blocks), np.uint32)
    given = np.zeros((BLOCK_IDS, blocks), bool)
    wide, bits = shares.astype(np.uint64), np.uint64(SHARE_BITS)
    limit = wide << np.uint64(63 - SHARE_BITS)
    # Coded from the last id to the first, so that reading runs forwards.
    for step in range(BLOCK_IDS - 1, -1, -1):
        live = blocks if step < tail else blocks - 1
        if not live:
            continue
        at, now = grid[step, :live], state[:live]
        full = now >= limit[at]
        words[step, :live] = now.astype(np.uint32)
        given[step, :live] = full
        now = np.where(full, now >> _WORD, now)
        share = wide[at]
        whole = now // share
        state[:live] = (whole << bits) + (now - whole * share) + first[at]
    stream = words.T[given.T]
    places = np.concatenate(([0], np.cumsum(given.sum(axis=0)))).astype(np.uint32)
    raw = ids.astype("<u4")
    sums = np.array([zlib.crc32(raw[i: i + BLOCK_IDS].tobytes()) for i in range(0, len(raw), BLOCK_IDS)], np.uint32)
    head = struct.pack("<8s4I", MAGIC, len(ids), len(lengths), len(present), blocks)
    parts = (present, shares, lengths.astype(np.uint32), state, places, sums, stream)
    return head + b"".join(p.astype(p.dtype.newbyteorder("<")).tobytes() for p in parts)


def unpack_ids(payload: bytes, from_block: int = 0, to_block: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the blocks asked for (all by default), and the lengths of
    all texts of the segment.  A damaged block raises ``ValueError``."""
    magic, total, texts, kinds, blocks = struct.unpack_from("<8s4I", payload)
    if magic != MAGIC:
        raise ValueError("not a token segment")
    at = struct.calcsize("<8s4I")
    parts = []
    for size, kind in ((kinds, "<u4"), (kinds, "<u4"), (texts, "<u4"), (blocks, "<u8"), (blocks + 1, "<u4"), (blocks, "<u4")):
        parts.append(np.frombuffer(payload, kind, size, at))
        at += parts[-1].nbytes
    present, shares, lengths, states, places, sums = parts
    stream = np.concatenate((np.frombuffer(payload, "<u4", int(places[-1]), at), [0])).astype(np.uint64)
    to_block = blocks if to_block is None else min(to_block, blocks)
    owner = np.repeat(np.arange(kinds, dtype=np.int32), shares)
    wide = shares.astype(np.uint64)
    first = np.cumsum(wide) - wide
    state = states[from_block:to_block].astype(np.uint64)
    place = places[from_block:to_block].astype(np.int64)
    out = np.zeros((BLOCK_IDS, len(state)), np.uint32)
    mask, bits = np.uint64((1 << SHARE_BITS) - 1), np.uint64(SHARE_BITS)
    tail = total - (blocks - 1) * BLOCK_IDS
    for step in range(BLOCK_IDS):
        live = len(state) if to_block < blocks or step < tail else len(state) - 1
        if not live:
            break
        now = state[:live]
        slot = now & mask
        kind = owner[slot]
        out[step, :live] = present[kind]
        now = wide[kind] * (now >> bits) + slot - first[kind]
        low = now < LOWEST
        state[:live] = np.where(low, (now << _WORD) | stream[np.where(low, place[:live], -1)], now)
        place[:live] += low
    ids = out.T.ravel()[: min(total - from_block * BLOCK_IDS, out.size)]
    for i in range(to_block - from_block):
        if zlib.crc32(ids[i * BLOCK_IDS: (i + 1) * BLOCK_IDS].astype("<u4").tobytes()) != sums[from_block + i]:
            raise ValueError(f"block {from_block + i} of a token segment is damaged")
    return ids, lengths


# How byte-level tokenizers split text into words, and the characters they
# write for bytes that are not printable (the others stand for themselves).
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARACTERS = dict(zip([b for b in range(256) if b not in _PRINTABLE], range(256, 512)))


class TextEncoder:
    """Ids of texts, as the tokenizers library gives them.

    A byte-level tokenizer encodes each word by itself, and never joins what
    lies on both sides of the first space after a word.  So texts are cut at
    single spaces, the ids of the pieces and of the words in them are kept
    and looked up, and only new words go to the library's model.  Other
    tokenizers, and texts with a special token, are encoded as a whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split, model = parts.get("pre_tokenizer") or {}, parts.get("model") or {}
        self.by_word = (
            parts.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space", True) and model.get("type") == "BPE" and not model.get("dropout"))
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.split = regex.compile(WORD_PATTERN).findall
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        """The ids of text that begins and ends where words do."""
        found = []
        for word in self.split(piece):
            ids = self.words.get(word)
            if ids is None:
                written = word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
                ids = self.words[word] = array("I", [t.id for t in self.tokenizer.model.tokenize(written)]).tobytes()
            found.append(ids)
        return b"".join(found)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The 32-bit ids of each text."""
        for kept in (self.words, self.pieces):
            if len(kept) > CACHED_WORDS:
                kept.clear()
        out = []
        for text in texts:
            if not self.by_word or any(s in text for s in self.special):
                out.append(self._whole(text))
                continue
            if "  " in text:
                out.append(self._piece(text))
                continue
            first, *rest = text.split(" ")
            ids = list(map(self.pieces.get, rest))
            if None in ids:
                for i, found in enumerate(ids):
                    if found is None:
                        # A word may be new more than once in a text.
                        ids[i] = self.pieces.get(rest[i]) or self.pieces.setdefault(rest[i], self._piece(f" {rest[i]}"))
            out.append(self._piece(first) + b"".join(ids))
        return out


_encoders: dict[int, TextEncoder] = {}


def _encoder(definition: str) -> TextEncoder:
    """One encoder for each worker, kept from task to task."""
    name = hash(definition)
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = TextEncoder(definition)
    return _encoders[name]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str | None = None, key: str = "doc_id", text: str = "text",
                 end_id: int = 0) -> None:
    """Write the ids of all texts to ``path``, in ascending order of ``key``
    (null first; equal keys by a hash of the text).  Null texts are empty.
    The tokenizer file is read on the driver, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text"))
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(shared.value), TaskContext.get().partitionId()
        keys: list[int | None] = []
        coded: list[bytes] = []
        number = size = 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), "<u4")
            payload = pack_ids(ids, np.array([len(c) // 4 for c in coded], np.uint32))
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([number]), pa.array([len(ids)]), pa.array([keys], pa.list_(pa.int64())),
                 pa.array([payload], pa.binary())], ["part", "segment", "n_tokens", "keys", "payload"])

        for batch in batches:
            for some in pieces(batch, 1):
                for name, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    keys.append(name)
                    coded.append(ids + end)
                    size += len(coded[-1]) // 4
                    if size >= SEGMENT_IDS:
                        yield segment()
                        keys, coded, number, size = [], [], number + 1, 0
        if keys:
            yield segment()

    rows.mapInArrow(write, "part long, segment long, n_tokens long, keys array<long>, payload binary").write.parquet(path)


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """What the token files hold, a row for each text: ``key``, ``start``
    (the ids of all texts before it), ``n_tokens`` and ``ids_crc32`` (the
    checksum of its ids as little-endian 32-bit numbers)."""
    ship_package(spark)
    files = spark.read.parquet(path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, segment, keys, payload in zip(*[batch.column(i) for i in range(4)]):
                ids, lengths = unpack_ids(payload.as_buffer())
                raw, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(lengths, dtype=np.int64)
                starts = ends - lengths
                sums = [zlib.crc32(raw[4 * a: 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(sums), pa.int64()), pa.array([segment.as_py()] * len(sums), pa.int64()),
                     keys.values, pa.array(starts), pa.array(lengths.astype(np.int64)), pa.array(sums, pa.int64())],
                    ["part", "segment", "key", "within", "n_tokens", "ids_crc32"])

    texts = files.select("part", "segment", "keys", "payload").mapInArrow(
        read, "part long, segment long, key long, within long, n_tokens long, ids_crc32 long")
    # Places in the whole: running sums over the files, then in each file.
    sizes = files.select("part", "segment", "n_tokens")
    by_part = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    begun = Window.partitionBy("part").orderBy("segment")
    places = sizes.join(by_part, "part").select(
        "part", "segment", (F.col("before") + F.sum("n_tokens").over(begun) - F.col("n_tokens")).alias("begin"))
    return texts.join(places, ["part", "segment"]).select(
        F.col("key").alias(key), (F.col("begin") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
