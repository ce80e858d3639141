"""Compact codes for vectors: product quantisation with memoised grid cells.

A vector is cut into equal parts, and each part is replaced by the index of its nearest
codebook entry.  Most entries cannot be nearest anywhere near a given part: the space is
laid out in a coarse grid, and for each cell that occurs the entries that may be nearest
somewhere in its box are remembered.  An entry is left out if its smallest distance to the
box exceeds another entry's largest one.  Only the remembered entries are measured exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import prepare

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
# Edge length of a grid cell, and the number of cells that a task remembers at once.
CELL, REMEMBERED = 256, 1 << 20
# Larger components would overflow a distance.
LARGEST = float(1 << 27)


@dataclass(frozen=True)
class Codebooks:
    """``entries[p]`` holds the integer entries of part ``p``, one row each."""

    entries: np.ndarray
    width: int

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows that take part: an id, and no null, non-finite or overlarge component."""
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(fits)


def integer_parts(column: pa.Array, width: int) -> np.ndarray:
    """``floor(SCALE * x)`` of all components as (row, part, component), short vectors padded with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    if (sizes != width).any():
        padded = np.zeros((len(sizes), width), np.int64)
        padded[np.arange(width) < sizes[:, None]] = values
        values = padded
    return values.reshape(len(sizes), PARTS, width // PARTS)


def possible_entries(cells: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For each cell (its corner divided by the edge length), which entries may be nearest in its box."""
    low = cells[:, None, :] * CELL
    high = low + CELL - 1
    nearest = np.maximum(np.maximum(low - book, book - high), 0)
    farthest = np.maximum(np.abs(low - book), np.abs(high - book))
    return (nearest ** 2).sum(axis=2) <= (farthest ** 2).sum(axis=2).min(axis=1)[:, None]


class NearestEntry:
    """Finds the nearest entry of one part's codebook, remembering cells between batches."""

    def __init__(self, book: np.ndarray):
        self.book, self.known = book, {}

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each row's nearest entry, ties to the lower one, and its squared distance."""
        cells = np.ascontiguousarray(parts // CELL)
        keys, first, place = np.unique(cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel(), return_index=True,
                                       return_inverse=True)
        names = [k.tobytes() for k in keys]
        new = [i for i, name in enumerate(names) if name not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(range(len(names)))
        if new:
            self.known.update(zip([names[i] for i in new], possible_entries(cells[first[new]], self.book)))
        possible = np.stack([self.known[name] for name in names])[place]
        best, distance = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        for index, entry in enumerate(self.book):
            rows = np.flatnonzero(possible[:, index])
            apart = ((parts[rows] - entry) ** 2).sum(axis=1)
            closer = apart < distance[rows]
            best[rows[closer]], distance[rows[closer]] = index, apart[closer]
        return best, distance


def _each_batch(books: Codebooks, work: Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch | None]):
    """A ``mapInArrow`` function that assigns every part and hands the outcome to ``work``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(book) for book in books.entries]
        for batch in batches:
            if batch.num_rows:
                parts = integer_parts(batch.column("embedding"), books.width)
                found = [find(np.ascontiguousarray(parts[:, p])) for p, find in enumerate(nearest)]
                yield work(batch, parts, np.stack([b for b, _ in found], axis=1), np.stack([d for _, d in found], axis=1))
    return run


def _sums(batch: pa.RecordBatch, parts: np.ndarray, best: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    """Count and component sums of the parts that chose each entry."""
    slot = (best + np.arange(PARTS) * ENTRIES).ravel()
    flat = parts.reshape(len(slot), -1)
    order = np.argsort(slot, kind="stable")
    used, start, count = np.unique(slot[order], return_index=True, return_counts=True)
    return pa.record_batch({"slot": used, "n": count, "sums": list(np.add.reduceat(flat[order], start, axis=0))},
                           schema=pa.schema([("slot", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))


def learn_codebooks(vectors: DataFrame) -> Codebooks | None:
    """Codebooks of ``vectors`` (vec_id, embedding), or None if no row takes part.

    They start as the parts of the rows with the smallest ids (repeated ids: by components).
    In each round every part moves to its nearest entry, ties to the lower index, and entries
    become the rounded-down mean of their parts; unused ones stay.  Only the sums of the few
    entries reach the driver.
    """
    prepare(vectors.sparkSession)
    own = usable_vectors(vectors).select("vec_id", "embedding")
    width = -(-(own.agg(F.max(F.size("embedding"))).first()[0] or 0) // PARTS) * PARTS
    if not width:
        return None
    first = own.orderBy("vec_id", "embedding").limit(ENTRIES).select("embedding").collect()
    start = integer_parts(pa.array([r.embedding for r in first], pa.list_(pa.float64())), width)
    books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)), width)
    vectors_only = own.select("embedding")
    for _ in range(ROUNDS):
        sums = vectors_only.mapInArrow(_each_batch(books, _sums), "slot bigint, n bigint, sums array<bigint>")
        total = sums.groupBy("slot").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[k].cast("decimal(38,0)")).alias(f"s{k}")
                                                                 for k in range(width // PARTS)])
        entries = books.entries.copy()
        for row in total.collect():
            entries[row.slot // ENTRIES, row.slot % ENTRIES] = [int(s) // row.n for s in row[2:]]
        books = Codebooks(entries, width)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks | None) -> DataFrame:
    """``vectors`` that take part, with two more columns: ``code``, two hex digits for each part's
    entry, and ``error``, the squared distances to the entries summed over the parts."""
    code, error = "code", "error"
    own = usable_vectors(vectors)
    kept = [c for c in vectors.columns if c not in (code, error)]
    if books is None:
        return own.select(*kept, F.lit("").alias(code), F.lit(0).cast("bigint").alias(error)).limit(0)

    def coded(batch: pa.RecordBatch, parts: np.ndarray, best: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
        texts = [row.tobytes().hex() for row in best.astype(np.uint8)]
        return pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(texts, pa.string()),
                                           pa.array(distance.sum(axis=1))], [*kept, code, error])

    schema = own.select(*kept, F.lit("").alias(code), F.lit(0).cast("bigint").alias(error)).schema
    return own.select(*kept).mapInArrow(_each_batch(books, coded), schema)


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error summed over all rows of the same label (nulls together)."""
    known = F.struct(F.col("label").isNull().alias("missing"), F.coalesce("label", F.lit(0)).alias("value"))
    codes = codes.withColumn("_label", known)
    totals = codes.groupBy("_label").agg(F.sum("error").alias("label_error"))
    return codes.join(totals, "_label").drop("_label")
