"""Remove passages that repeat across documents, found with suffix arrays.

Every window of ``WINDOW`` bytes is filed under an anchor, the smallest hash of the
short strings in it, so equal windows always meet.  Anchors seen in one document
only are dropped first.  The passages around the others are sharded by anchor; the
suffix array of a shard puts equal windows side by side, and the common prefixes
tell them apart.  Each document then loses what an earlier one already has.

Documents are worked on in chunks, and a passage that many documents share leaves
its chunk once, so no passage gathers all its copies in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.suffix_array import permuted_common_prefixes, suffix_array

WINDOW = 50
GRAM = 20  # bytes of an anchor
LONGEST = 256  # windows in one passage
CHUNK_BYTES = 8 << 20
SHARD_BYTES = 1 << 20
BLOCK_BYTES = 1 << 17
NO_ID = np.iinfo(np.int64).max

BASE = np.uint64(0x9E3779B97F4A7C15)
BYTES = np.random.default_rng(2).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def power_of_base(n: int) -> np.uint64:
    return np.uint64(pow(int(BASE), n, 1 << 64))


def _anchor_keys(data: np.ndarray) -> np.ndarray:
    """The anchor of each window of ``data``: the smallest mixed hash of its grams, an even number."""
    h = BYTES[data]
    for size in (1, 2, 4, 8):
        four = h if size == 4 else None if size < 4 else four
        h = h[:-size] * power_of_base(size) + h[size:]
    h = h[:-4] * power_of_base(4) + four[16:]
    h = (h ^ h >> np.uint64(32)) * BASE
    h ^= h >> np.uint64(29)
    span = WINDOW - GRAM + 1
    size = 1
    while 2 * size <= span:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    h = np.minimum(h[:len(h) - (span - size)], h[span - size:])
    return h & ~np.uint64(1)


def content_hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hashes of the strings ``data[start:start + length]``, wherever they lie."""
    out, step = np.empty(len(start), np.uint64), 1 << 16
    powers = np.full(min(len(data), step + int(length.max(initial=0))), BASE)
    powers[:1] = 1
    powers = np.multiply.accumulate(powers)
    cuts = np.searchsorted(start, np.arange(0, len(data) + step, step))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            at, own = start[a:b] - k * step, data[k * step:k * step + len(powers)]
            sums = np.append(np.uint64(0), np.cumsum(BYTES[own] * powers[:len(own)]))
            # Multiplying up to the last power makes the hash independent of the place.
            out[a:b] = (sums[at + length[a:b]] - sums[at]) * powers[step - 1 - at if len(powers) >= step else len(powers) - 1 - at]
            if len(powers) < step:
                out[a:b] *= power_of_base(step - len(powers))
    return out ^ length.astype(np.uint64)


class Passages:
    """The passages of some texts: runs of windows with one anchor.

    ``doc``, ``start`` (byte in ``data``), ``windows``, ``key`` (the anchor) and ``content``, a hash of
    the passage's bytes."""

    def __init__(self, texts: list[bytes]):
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        if len(self.data) < WINDOW:
            self.doc = self.start = self.windows = np.empty(0, np.int64)
            self.key = self.content = np.empty(0, np.uint64)
            return
        keys = _anchor_keys(self.data)
        # Windows over a text's end belong to none; they are filed under the odd number 1.
        for end in (self.offsets + self.lengths)[:-1]:
            keys[max(0, end - WINDOW + 1):end] = 1
        start = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
        windows = np.diff(np.append(start, len(keys)))
        start, windows = start[keys[start] != 1], windows[keys[start] != 1]
        pieces = -(-windows // LONGEST)
        if len(pieces) and pieces.max() > 1:
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.repeat(start, pieces) + nth * LONGEST
            windows = np.minimum(np.repeat(windows, pieces) - nth * LONGEST, LONGEST)
        self.start, self.windows, self.key = start, windows, keys[start]
        self.doc = np.searchsorted(self.offsets + self.lengths, start, side="right")
        self.content = content_hashes(self.data, start, windows + WINDOW - 1)


def _blocks(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, Passages]]:
    """Ids and passages of the chunk's texts, about ``BLOCK_BYTES`` at a time."""
    own, size = [], 0
    texts = [(t or "").encode("utf-8", "surrogatepass") for t in rows.text]
    ids = rows.id.to_numpy()
    for i, text in enumerate(texts):
        own.append(i)
        size += len(text)
        if size >= BLOCK_BYTES or i == len(texts) - 1:
            yield ids[own], Passages([texts[k] for k in own])
            own, size = [], 0


def _dealt(part: np.ndarray, chunk: int, **columns: np.ndarray) -> pd.DataFrame:
    """One row for each part, with its share of the columns as bytes."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
    split = {n: [x.tobytes() for x in np.split(c[order], cuts)] for n, c in columns.items()}
    return pd.DataFrame({"part": part[np.append(0, cuts)], "chunk": chunk, **split} if len(part) else
                        {"part": [], "chunk": [], **{n: [] for n in columns}})


def _least_most(order: np.ndarray, first: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(order):
        return ids, ids
    return np.minimum.reduceat(ids[order], first), np.maximum.reduceat(ids[order], first)


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys together, and where each group starts in it."""
    order = np.argsort(keys, kind="stable")
    own = keys[order]
    return order, np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.empty(0, np.int64)


def _part(keys: np.ndarray, n_parts: int) -> np.ndarray:
    return (((keys >> np.uint64(8)) * BASE >> np.uint64(20)) % np.uint64(n_parts)).astype(np.int64)


def _short(keys: np.ndarray) -> np.ndarray:
    """31 bits of an anchor, shifted by one.  A few anchors of a part agree by chance, which costs work only."""
    return (keys * BYTES[0] >> np.uint64(33)).astype(np.uint32) << np.uint32(1)


def _chunk_anchors(n_parts: int):
    """Anchors of a chunk, each once; the odd number after it if several documents have it."""
    def of(key, rows: pd.DataFrame) -> pd.DataFrame:
        found = [(p.key, ids[p.doc]) for ids, p in _blocks(rows)]
        keys, ids = (np.concatenate(x) for x in zip(*found))
        order, first = _grouped(keys)
        least, most = _least_most(order, first, ids)
        keys = keys[order[first]]
        return _dealt(_part(keys, n_parts), key[0], keys=_short(keys) | (least != most).astype(np.uint32))
    return of


def _shared_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    """For each chunk, its anchors that another document has too.

    All chunks are looked up in one pass: a search for each would go through the part's anchors as
    often as there are chunks."""
    keys = np.concatenate([np.frombuffer(k, np.uint32) for k in rows["keys"]])
    order = np.argsort(keys, kind="stable")
    every = keys[order]
    first = np.flatnonzero(np.append(True, every[1:] >> 1 != every[:-1] >> 1))
    last = np.append(first[1:], len(every)) - 1
    shared = np.empty(len(keys), bool)
    shared[order] = np.repeat((last > first) | (every[last] & 1 == 1), last - first + 1)
    cuts = np.cumsum([len(k) // keys.itemsize for k in rows["keys"]])[:-1]
    return pd.DataFrame({"chunk": rows.chunk, "part": rows.part,
                         "keys": [(own[of] & ~np.uint32(1)).tobytes() for own, of in zip(np.split(keys, cuts), np.split(shared, cuts))]})


def _chunk_passages(n_parts: int):
    """The chunk's passages with a shared anchor, each once, with the smallest id of their documents and
    whether there are several."""
    def of(key, rows: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        wanted = np.sort(np.concatenate([np.frombuffer(k, np.uint32) | np.uint64(p << 32) for k, p in zip(shared["keys"], shared.part)]
                                        or [np.empty(0, np.uint64)]))
        found = []
        if len(wanted) and len(rows):
            for ids, p in _blocks(rows):
                full = _short(p.key) | _part(p.key, n_parts).astype(np.uint64) << np.uint64(32)
                own = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, full), len(wanted) - 1)] == full)
                order, first = _grouped(p.content[own])
                if len(first):
                    at = own[order[first]]
                    texts = [p.data[s:s + n + WINDOW - 1].tobytes() for s, n in zip(p.start[at], p.windows[at])]
                    found.append((p.key[at], p.content[at], *_least_most(order, first, ids[p.doc[own]]), np.array(texts, object)))
        if not found:
            return pd.DataFrame({c: [] for c in ("part", "chunk", "slots", "ids", "several", "lengths", "texts")})
        keys, contents, least, most, texts = (np.concatenate(x) for x in zip(*found))
        order, first = _grouped(contents)
        least, most = np.minimum.reduceat(least[order], first), np.maximum.reduceat(most[order], first)
        part, slot = _part(keys, 2 * n_parts)[order[first]], (keys[order[first]] >> np.uint64(12)).astype(np.uint8)
        texts = texts[order[first]]
        out = _dealt(part, key[0], slots=slot, ids=least, several=least != most,
                     lengths=np.array([len(t) for t in texts], np.uint16))
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order])) + 1
        out["texts"] = [b"".join(own) for own in np.split(texts[order], cuts)]
        return out
    return of


def earliest_owner(texts: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``texts``, the smallest of ``ids`` whose text has it; and where each text's
    windows start in the result.  Texts are at least a window long."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    offsets = np.cumsum(lengths) - lengths
    order = suffix_array(data)
    shares = permuted_common_prefixes(data, order)[order] >= WINDOW
    owner = np.repeat(ids, lengths)
    inside = np.arange(len(data)) - np.repeat(offsets, lengths) <= np.repeat(lengths, lengths) - WINDOW
    owner[~inside] = NO_ID
    first = np.flatnonzero(~shares)
    least = np.empty(len(data), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owner[order], first), np.diff(np.append(first, len(data))))
    windows = lengths - WINDOW + 1
    return least[inside], np.cumsum(windows) - windows


def _judge_passages(rows: pd.DataFrame) -> pd.DataFrame:
    """For each chunk, the window ranges of its passages that an earlier document than some of
    theirs has: rows of content, first window, end window, smallest id.

    Equal anchors have equal slots, so the part can be sorted in shards of whole slots."""
    slots, ids, several, lengths = (np.concatenate([np.frombuffer(x, kind) for x in rows[c]]) for c, kind in
                                    (("slots", np.uint8), ("ids", np.int64), ("several", bool), ("lengths", np.uint16)))
    chunk = np.repeat(np.arange(len(rows)), [len(x) for x in rows.slots])
    lengths, joined = lengths.astype(np.int64), b"".join(rows.texts)
    ends = np.cumsum(lengths)
    contents = content_hashes(np.frombuffer(joined, np.uint8), ends - lengths, lengths)
    order, first = _grouped(contents)
    least = np.minimum.reduceat(ids[order], first)
    distinct = order[first]
    by_slot = np.argsort(slots[distinct], kind="stable")
    place = np.empty(len(distinct), np.int64)
    place[by_slot] = np.arange(len(distinct))
    which = np.empty(len(contents), np.int64)  # place of each passage among the distinct ones
    which[order] = np.repeat(place, np.diff(np.append(first, len(order))))
    distinct, least = distinct[by_slot], least[by_slot]
    own, size = slots[distinct], np.cumsum(lengths[distinct])
    new = np.append(True, own[1:] != own[:-1])
    shard = np.maximum.accumulate(np.where(new, size // SHARD_BYTES, 0))
    cuts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
    ranges = []
    for a, b in zip(cuts, np.append(cuts[1:], len(distinct))):
        texts = [joined[ends[i] - lengths[i]:ends[i]] for i in distinct[a:b]]
        owner, start = earliest_owner(texts, least[a:b])
        fresh = np.append(True, owner[1:] != owner[:-1])
        fresh[start] = True
        at = np.flatnonzero(fresh)
        passage = np.searchsorted(start, at, side="right") - 1
        ranges.append(np.stack([passage + a, at - start[passage], np.append(at[1:], len(owner)) - start[passage], owner[at]]))
    passage, begin, end, owner = np.concatenate(ranges, axis=1)
    n_ranges = np.bincount(passage, minlength=len(distinct))
    first = np.cumsum(n_ranges) - n_ranges
    times = n_ranges[which]
    entry = np.repeat(np.arange(len(which)), times)
    at = first[which[entry]] + np.arange(len(entry)) - np.repeat(np.cumsum(times) - times, times)
    useful = several[entry] | (owner[at] < ids[entry])
    entry, at = entry[useful], at[useful]
    table = np.stack([contents[entry].view(np.int64), begin[at], end[at], owner[at]], axis=1)
    cuts = np.searchsorted(chunk[entry], np.arange(len(rows) + 1))
    return pd.DataFrame({"chunk": rows.chunk, "ranges": [table[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})


def _removed(ids: np.ndarray, p: Passages, table: np.ndarray) -> np.ndarray:
    """Flags of the bytes that an earlier document has, from ranges sorted by content."""
    change = np.zeros(len(p.data) + 1, np.int32)
    if len(table) and len(p.content):
        contents = table[:, 0].view(np.uint64)  # columns are contiguous
        low, high = np.searchsorted(contents, p.content), np.searchsorted(contents, p.content, side="right")
        times = high - low
        entry = np.repeat(np.arange(len(times)), times)
        at = low[entry] + np.arange(len(entry)) - np.repeat(np.cumsum(times) - times, times)
        late = ids[p.doc[entry]] > table[at, 3]
        entry, at = entry[late], at[late]
        np.add.at(change, p.start[entry] + table[at, 1], 1)
        np.add.at(change, p.start[entry] + table[at, 2] + WINDOW - 1, -1)
    return np.cumsum(change[:-1]) > 0


def _cleaned(key, rows: pd.DataFrame, ranges: pd.DataFrame) -> pd.DataFrame:
    table = np.concatenate([np.frombuffer(r, np.int64).reshape(-1, 4) for r in ranges.ranges] or [np.empty((0, 4), np.int64)])
    table = np.asfortranarray(table[np.argsort(table[:, 0].copy().view(np.uint64), kind="stable")])
    out = []
    for ids, p in _blocks(rows) if len(rows) else ():
        gone = _removed(ids, p, table)
        for i, start, n in zip(ids, p.offsets, p.lengths):
            own = gone[start:start + n]
            edges = np.flatnonzero(np.diff(np.concatenate(([0], own.view(np.int8), [0]))))
            out.append((i, n, edges[::2], edges[1::2], p.data[start:start + n][~own].tobytes()))
    return pd.DataFrame(out, columns=["doc_id", "n_bytes", "starts", "ends", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``n_bytes`` of the text in UTF-8, the removed byte ranges
    (``starts``, ``ends``, maximal runs) and the ``kept`` bytes.

    A byte is removed if a string of :data:`WINDOW` bytes over it also occurs in a
    document with a smaller id.  Null texts are empty.  Rows of one id never take
    from each other, and rows without an id come after all others.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_chunks = total // CHUNK_BYTES + 1
    n_parts = total // (2 * CHUNK_BYTES) + 1
    chunk = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(n_chunks))
    texts = docs.select(F.coalesce("doc_id", F.lit(int(NO_ID))).alias("id"), "text", chunk.alias("chunk")).groupBy("chunk")
    anchors = texts.applyInPandas(_chunk_anchors(n_parts), "part bigint, chunk bigint, keys binary")
    shared = anchors.groupBy("part").applyInPandas(_shared_anchors, "chunk bigint, part bigint, keys binary")
    passages = texts.cogroup(shared.groupBy("chunk")).applyInPandas(
        _chunk_passages(n_parts),
        "part bigint, chunk bigint, slots binary, ids binary, several binary, lengths binary, texts binary")
    judged = passages.groupBy("part").applyInPandas(_judge_passages, "chunk bigint, ranges binary")
    cleaned = texts.cogroup(judged.groupBy("chunk")).applyInPandas(
        _cleaned, "doc_id bigint, n_bytes bigint, starts array<bigint>, ends array<bigint>, kept binary")
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") != int(NO_ID), F.col("doc_id")))
