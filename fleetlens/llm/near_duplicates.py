"""Near-duplicate documents by min-max hashing.

Each hash permutation of a document's word shingles gives two signature values,
the smallest and the largest, so half the permutations do.  Documents that agree
on a band of values are candidates; links are confirmed on the full shingle sets.

Documents with equal sets are one class from the start.  In a band's bucket each
member is first compared with the first one and with its neighbour in an order
that puts members that agree on the next band side by side.  This joins most of a
large group with few comparisons.  Then all pairs of a bucket's members that are
still in different components are compared, in blocks of bounded size.

Full sets are many times larger than signatures.  So signatures go first, and only
documents that have a likely partner are compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import saved, sieved
from fleetlens.llm.components import connected_components

SHINGLE = 5
PERCENT = 75
ROWS, BANDS = 4, 32
# Shingles on each side of a block, a document counting as at least DOC_COST.
BLOCK, DOC_COST = 1 << 18, 512
# The first few bands join most of what is left of a group, so the others find little to compare.
FIRST_BANDS = 4
# Share of equal signature values from which a pair is compared in full.  A pair at 75 % lies below it
# about once in ten million times, far less often than it shares no band.
LIKELY = 0.55
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.random.default_rng(1).integers(1, 1 << 62, ROWS * BANDS // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words (parted by ASCII white space, A-Z
    lower-cased); a text with fewer words is one run, one without words has none."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(h))
    n = len(h) - size + 1
    runs = h[:n] + np.uint64(size)
    for k in range(1, size):
        runs = (runs ^ runs >> np.uint64(32)) * MIX + h[k:n + k]
    return np.unique((runs ^ runs >> np.uint64(29)) * MIX)


def signature(runs: np.ndarray) -> np.ndarray:
    """Minimum and maximum of the shingles under each permutation."""
    low = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(MULTIPLIERS), np.uint64)
    for at in range(0, len(runs), 4096):
        values = MULTIPLIERS[:, None] * runs[at:at + 4096]
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    return np.stack([low, high], axis=1).ravel()


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each band of :data:`ROWS` signature values."""
    values = values.reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = (keys ^ keys >> np.uint64(32)) * MIX + values[:, k]
    return ((keys ^ keys >> np.uint64(29)) * MIX).view(np.int64)


def _described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Size, digest and band keys of each text's shingle set, and the low bits of its signature."""
    for texts in batches:
        rows = []
        for text in texts:
            runs = shingles(text)
            values = signature(runs)
            rows.append((len(runs), hashlib.blake2b(runs.tobytes(), digest_size=16).digest(), band_keys(values),
                         values.astype(np.uint16).tobytes()) if len(runs) else (0, None, None, None))
        yield pd.DataFrame(rows, columns=["n", "digest", "bands", "marks"])


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs from bucket members sorted by key: each member with the bucket's first and with the one
    before it, if their sizes allow the similarity.

    A bucket can go on in the next partition, so the first member of a
    partition's first and last bucket is given out too, with no partner.
    """
    first, last = None, None  # first member of the open bucket, and the latest member
    opened = False
    for rows in batches:
        if not len(rows):
            continue
        key, doc, n = (rows[c].to_numpy() for c in ("key", "doc", "n"))
        if last is not None:
            key, doc, n = np.append(last[0], key), np.append(last[1], doc), np.append(last[2], n)
        new = np.append(True, key[1:] != key[:-1])
        start = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
        heads, sizes = doc[start], n[start]
        if last is not None:
            heads[start == 0], sizes[start == 0] = first[1], first[2]
        if not opened:
            opened = True
            yield pd.DataFrame({"a": [doc[0]], "b": [None], "key": [key[0]]}).astype({"b": "Int64"})
        at = np.flatnonzero(~new)
        pairs = np.concatenate([np.stack([heads[at], doc[at], sizes[at], n[at]]),
                                np.stack([doc[at - 1], doc[at], n[at - 1], n[at]])], axis=1)
        fits = 100 * np.minimum(pairs[2], pairs[3]) >= PERCENT * np.maximum(pairs[2], pairs[3])
        pairs = np.unique(np.sort(pairs[:2, fits & (pairs[0] != pairs[1])], axis=0), axis=1)
        yield pd.DataFrame({"a": pairs[0], "b": pairs[1], "key": 0}).astype({"b": "Int64"})
        first, last = (key[-1], heads[-1], sizes[-1]), (key[-1], doc[-1], n[-1])
    if first is not None:
        yield pd.DataFrame({"a": [first[1]], "b": [None], "key": [first[0]]}).astype({"b": "Int64"})


def candidate_pairs(classes: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of documents to compare first, from ``classes`` (doc, n, bands).

    Members are dealt out in ranges of their band key, so a bucket of any size spans
    as many tasks as it needs.
    """
    members = classes.select("doc", "n", F.posexplode("bands").alias("band", "key"),
                             "bands").select("doc", "n", "key", F.element_at("bands", (F.col("band") + 1) % BANDS + 1).alias("next"))
    order = ["key", "next", "n", "doc"]
    found = (members.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "doc", "n")
             .mapInPandas(_neighbours, "a bigint, b bigint, key bigint"))
    found = saved(found, "candidates")
    # Two rows for each partition: the pieces of buckets that were cut.
    cut = found.filter("b is null").select("key", "a").distinct()
    joined = cut.withColumn("b", F.lead("a").over(Window.partitionBy("key").orderBy("a"))).filter("b is not null")
    return found.filter("b is not null").select("a", "b").union(joined.select("a", "b")).distinct()


def shingle_sets(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """The full shingle sets (``doc``, ``runs``) of the ``wanted`` documents."""
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingles(t).tobytes())

    texts = sieved(docs.select(F.col("doc_id").alias("doc"), "text"), "doc", wanted)
    return saved(wanted.join(texts, "doc").select("doc", packed("text").alias("runs")), "shingles")


def likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The ``pairs`` whose signatures agree on :data:`LIKELY` of their values."""
    @F.pandas_udf("boolean")
    def agree(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(s), np.uint16).reshape(len(s), -1) for s in (left, right))
        return pd.Series((a == b).mean(axis=1) >= LIKELY if len(left) else [], dtype=bool)

    a, b = (classes.select(F.col("doc").alias(side), F.col("marks").alias(f"marks_{side}")) for side in "ab")
    return pairs.join(a, "a").join(b, "b").filter(agree("marks_a", "marks_b")).select("a", "b")


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` whose full shingle sets are similar enough."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def check(a, b):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * common >= PERCENT * (len(a) + len(b) - common)
        return pd.Series([check(a, b) for a, b in zip(left, right)], dtype=bool)

    wanted = saved(pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct(), "wanted")
    sets = shingle_sets(wanted, docs)
    a, b = sets.toDF("a", "runs_a"), sets.toDF("b", "runs_b")
    return pairs.join(a, "a").join(b, "b").filter(similar("runs_a", "runs_b")).select("a", "b")


def _with_likely_partner(rows: pd.DataFrame) -> pd.DataFrame:
    """The members of a block that have a likely partner of another component on its other side.

    A pair counts in the first band on which it agrees, so it is compared in full once."""
    left, band = rows.left.to_numpy(), int(rows.band.iloc[0])
    marks = np.frombuffer(b"".join(rows.marks), np.uint16).reshape(len(rows), -1)
    group, n = rows.component.to_numpy(), rows.n.to_numpy()
    right, keep = np.flatnonzero(~left), np.zeros(len(rows), bool)
    for i in np.flatnonzero(left):
        other = right[(group[right] != group[i]) & (100 * np.minimum(n[right], n[i]) >= PERCENT * np.maximum(n[right], n[i]))]
        equal = marks[other] == marks[i]
        seen = equal[:, :band * ROWS].reshape(len(other), band, ROWS).all(axis=2).any(axis=1)
        found = other[(equal.mean(axis=1) >= LIKELY) & ~seen]
        keep[found] = True
        keep[i] = len(found) > 0
    return rows.loc[keep, ["key", "l", "r", "doc", "component", "left"]]


def _joining_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between a block's two sides that join different components.

    Every pair across the sides is compared on its full shingle sets, unless both
    are in one component already, by earlier links of this block too."""
    rows = rows.sort_values("left", kind="stable")
    n_right = int((~rows.left).sum())
    found = []
    if 0 < n_right < len(rows):
        sets = [np.frombuffer(r, np.uint64) for r in rows.runs]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        doc, group = rows.doc.to_numpy(), rows.component.to_numpy().copy()
        right, n = codes[:starts[n_right]], sizes[:n_right]
        has = np.zeros(codes.max() + 1, np.int32)
        for i in range(n_right, len(rows)):
            other = (group[:n_right] != group[i]) & (100 * np.minimum(n, sizes[i]) >= PERCENT * np.maximum(n, sizes[i]))
            if not other.any():
                continue
            own = codes[starts[i]:starts[i] + sizes[i]]
            has[own] = 1
            common = np.add.reduceat(has[right], starts[:n_right])
            has[own] = 0
            linked = np.flatnonzero(other & (100 * common >= PERCENT * (n + sizes[i] - common)))
            if len(linked):
                joined, first = np.unique(group[linked], return_index=True)
                found += [(doc[i], doc[k]) for k in linked[first]]
                group[np.isin(group, joined)] = group[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def remaining_links(classes: DataFrame, components: DataFrame, docs: DataFrame, bands: range) -> DataFrame:
    """Links that join ``components`` (doc, component), from all pairs that agree on one of ``bands``.

    A bucket's members outside its largest component meet all its members, each
    side dealt into blocks, so a bucket of any size spans as many tasks as it needs.
    """
    chosen = F.posexplode(F.slice("bands", bands.start + 1, len(bands))).alias("band", "key")
    members = (classes.join(components, "doc", "left")
               .select("doc", "n", F.coalesce("component", "doc").alias("component"),
                       F.greatest("n", F.lit(DOC_COST)).alias("cost"), chosen)
               .withColumn("band", F.col("band") + bands.start))
    shares = members.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum("cost").alias("cost"))
    # Both members of a bucket of two have been compared.
    buckets = (shares.groupBy("key").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"), F.count("*").alias("parts"),
                                         F.max(F.struct("cost", "component")).alias("main"))
               .filter("parts > 1 and n > 2")
               .select("key", F.col("main.component").alias("main"), F.ceil(F.col("cost") / BLOCK).alias("rights"),
                       F.ceil((F.col("cost") - F.col("main.cost")) / BLOCK).alias("lefts")))
    members = saved(members.drop("cost").join(buckets, "key"), "open_buckets")
    marks = classes.select("doc", "marks")

    def dealt(n: str):
        return F.pmod(F.xxhash64("doc"), F.col(n))

    def every(n: str):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))

    right = members.select("key", "band", "doc", "n", "component", F.lit(False).alias("left"), every("lefts").alias("l"), dealt("rights").alias("r"))
    left = (members.filter("component != main")
            .select("key", "band", "doc", "n", "component", F.lit(True).alias("left"), dealt("lefts").alias("l"), every("rights").alias("r")))
    blocks = saved(right.union(left).join(marks, "doc").groupBy("key", "l", "r").applyInPandas(
        _with_likely_partner, "key bigint, l bigint, r bigint, doc bigint, component bigint, left boolean"), "likely_members")
    sets = shingle_sets(saved(blocks.select("doc").distinct(), "wanted"), docs)
    return blocks.join(sets, "doc").groupBy("key", "l", "r").applyInPandas(_joining_links, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links, itself included) and ``kept``, whether that is its own.

    Two documents are linked if their sets of five-word shingles share at least
    75 % of their union.  Documents without words are linked with nothing.  A row
    without an id can follow others but represents none.
    """
    describe = F.pandas_udf(_described, "struct<n:bigint,digest:binary,bands:array<bigint>,marks:binary>")
    described = docs.select("doc_id", describe("text").alias("d")).select("doc_id", "d.*")
    described = saved(described, "signatures")
    classes = (described.filter("digest is not null and doc_id is not null").groupBy("digest")
               .agg(F.min(F.struct("doc_id", "n", "bands", "marks")).alias("m"))
               .select("digest", F.col("m.doc_id").alias("doc"), "m.n", "m.bands", "m.marks"))
    classes = saved(classes, "classes")
    classes_only = classes.select("doc", "n", "bands", "marks")
    links = saved(confirmed(saved(likely(candidate_pairs(classes_only), classes_only), "likely_pairs"), docs), "links")
    components = connected_components(links).toDF("doc", "component")
    for bands in (range(FIRST_BANDS), range(FIRST_BANDS, BANDS)):
        more = saved(remaining_links(classes_only, components, docs, bands), "links")
        if not more.isEmpty():
            links = components.toDF("a", "b").union(more)
            components = connected_components(links).toDF("doc", "component")
    named = (classes.select("digest", "doc").join(components, "doc", "left")
             .select("digest", F.coalesce("component", "doc").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (described.select("doc_id", "n", "digest").join(named, "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, but for those that follow another document of their group."""
    dropped = near_duplicate_groups(docs).filter("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
