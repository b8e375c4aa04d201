"""Running Arrow functions over the text column of a table, and storing
intermediate tables in the shared folder."""

from __future__ import annotations

import gc
import re
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import fresh_dir

# Texts are worked on in pieces of about this many bytes, so that memory does
# not depend on the number of rows in a batch.  One text is never cut.
PIECE_BYTES = 2 << 20


def text_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string column and the offset of each text
    in them (one more than there are texts); null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]: ends[-1]], ends - ends[0]


def pieces(batch: pa.RecordBatch, column: int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold at most ``limit`` bytes, or one row."""
    _, offsets = text_offsets(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's modules to the executors, once for each Spark
    application, so that they need no installation of it."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    top = Path(__file__).resolve().parent.parent
    archive = Path(tempfile.mkdtemp(prefix="tillroll-code-")) / "tillroll-code.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(top.rglob("*.py")):
            out.write(source, source.relative_to(top.parent))
    # Spark copies the file to every executor itself.
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


def map_texts(docs: DataFrame, text: str, keep: list[str], fields: list[tuple[str, T.DataType]],
              function: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``docs`` with the columns ``keep`` and, for each of ``fields``, what
    ``function`` makes of the texts.  A kept column with the name of a new
    one gives way to it."""
    ship_package(docs.sparkSession)
    names = [name for name, _ in fields]
    kept = [c for c in keep if c not in names]
    inside = text in kept
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept], F.lit(True).alias("_present")).alias("_row"),
                         *([] if inside else [F.col(f"`{text}`").cast("string").alias("_text")]))
    schema = T.StructType([packed.schema["_row"], *[T.StructField(n, t) for n, t in fields]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(text) if inside else batch.column(1)
            whole = pa.RecordBatch.from_arrays([batch.column(0), texts], ["_row", "_text"])
            for part in pieces(whole, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), *function(part.column(1))], ["_row", *names])

    return packed.mapInArrow(run, schema).select(*[F.col(f"_row.`{c}`") for c in kept], *names)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder of the shared working folder and read
    back: its lineage ends there, and lost executors do not lose it.  The
    shuffle files it took are released."""
    spark = df.sparkSession
    path = fresh_dir(spark, re.sub(r"\W+", "-", purpose))
    df.write.parquet(path)
    schema = df.schema
    del df
    release_shuffles(spark)
    return spark.read.schema(schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Spark deletes shuffle files once the driver's garbage collector has
    found their plans unused, which can take very long on an idle driver."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
