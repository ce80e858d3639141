"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import scratch_path, ship_library_to_workers

HELD_OUT_FOLD = 2


# Whole texts go to Python in batches of this many rows, which bounds a worker's memory.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> None:
    """Settings that the text operators need in a session."""
    ship_library_to_workers()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, which cuts its
    lineage and survives lost executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Bits of the filter that thins out a table before a join, 8 MB in all.
SIEVE_BITS = 1 << 26


def sieved(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be among those of ``wanted``'s only column.

    A join with ``wanted`` then shuffles few other rows.  The filter has a fixed size, so with
    very many wanted keys it lets more through; it never drops a wanted one.
    """
    place = F.pmod(F.xxhash64(F.col(wanted.columns[0]).cast("bigint")), F.lit(SIEVE_BITS))
    maps = (wanted.select(place.alias("h")).groupBy(F.bitmap_bucket_number("h").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("h")).alias("bits")).collect())
    # Spark's bitmaps hold 2**15 bits each and are numbered from one.
    table = np.zeros((SIEVE_BITS // (1 << 15) + 2, 1 << 12), np.uint8)
    for row in maps:
        table[row.bucket] = np.frombuffer(row.bits, np.uint8)
    table = df.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def may_be_wanted(bucket: pd.Series, bit: pd.Series) -> pd.Series:
        bit = bit.to_numpy()
        return pd.Series((table.value[bucket.to_numpy(), bit >> 3] >> (bit & 7) & 1).astype(bool))

    own = F.pmod(F.xxhash64(F.coalesce(F.col(key), F.lit(0)).cast("bigint")), F.lit(SIEVE_BITS))
    return df.filter(may_be_wanted(F.bitmap_bucket_number(own), F.bitmap_bit_position(own)))


def fold(doc_id: Column | str) -> Column:
    """A document's fold 0..3, from the CRC-32 of its id as text (a null id counts as empty text)."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4


def held_out(doc_id: Column | str) -> Column:
    """True for the documents that models never learn from."""
    return fold(doc_id) == HELD_OUT_FOLD


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def labelled_sample(df: DataFrame, key: str, label: str, per_class: int, seed: int = 17) -> DataFrame:
    """About ``per_class`` rows of each non-null label, chosen by a hash of ``key``.

    The choice depends on the key alone, so reruns pick the same rows.  A label
    with fewer rows keeps them all.  One small row per label reaches the driver.
    """
    df = df.filter(F.col(label).isNotNull())
    counts = df.groupBy(label).count().collect()
    place = F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 31) - 1)) / float(1 << 31)
    keep = F.lit(False)
    for value, n in counts:
        keep = keep | ((F.col(label) == F.lit(value)) & (place < F.lit(min(1.0, per_class / n))))
    return df.filter(keep)


def _word_table() -> bytes:
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for b in b"0123456789abcdefghijklmnopqrstuvwxyz":
        table[b] = b
    for b in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        table[b] = b + 32
    return bytes(table)


WORD_BYTES = _word_table()


def word_bytes(text: str | None) -> bytes:
    """The text's UTF-8 bytes with A-Z lower-cased and every other ASCII byte that is
    no letter or digit turned into a blank; byte offsets stay those of the text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES)


def digest(parts: Iterable[str]) -> str:
    import hashlib

    return hashlib.sha256(",".join(parts).encode()).hexdigest()
