"""Toxicity scores from a small convolutional text classifier, trained with NumPy.

A word's embedding is the sum of hashed vectors of the word and its prefixes, so
unseen forms of a known word still count.  Filters one, two and three words wide
run over the whole text; the highest answer of each filter feeds a logistic
output.  Languages written without spaces are read character by character.

A bounded sample of labelled documents trains the network.  Thresholds come from the
scores of all labelled documents that are kept apart from it, for each language.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import fresh_name, held_out, labelled_sample, word_bytes

WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSION = 12
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
PREFIXES = (4, 6, 7)  # in bytes
MIX = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
DECISION = 0.3


# Letters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which are written without spaces.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")
# Logits are counted in steps of this size.
BIN = 1 / 16


def split_words(text: str | None) -> list[bytes]:
    return word_bytes(UNSPACED.sub(r" \g<0> ", (text or "").lower())).split()


def word_buckets(words: list[bytes]) -> np.ndarray:
    """Hash buckets of each whole word and of its prefixes, one row per word."""
    import xxhash

    start = np.array(words, "S8").view("<u8")
    whole = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    prefixes = [(start & np.uint64((1 << 8 * n) - 1)) * MIX[1] + np.uint64(n) for n in PREFIXES]
    mixed = np.stack([whole, *prefixes], axis=1)
    return ((mixed ^ mixed >> np.uint64(29)) * MIX[0] >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


class Corpus:
    """Texts as word codes: the distinct words' buckets, and each text's range of codes.

    A text is padded with a blank word at both ends, so filters of any width fit."""

    def __init__(self, texts):
        codes: dict[bytes, int] = defaultdict(count().__next__)
        pad = codes[b""]
        flat, self.starts = [], []
        for text in texts:
            self.starts.append(len(flat))
            flat.append(pad)
            flat.extend(map(codes.__getitem__, split_words(text)))
            flat.extend([pad] * (max(WIDTHS) - 1))
        self.codes = np.array(flat, np.int32)
        self.starts = np.array(self.starts)
        self.buckets = word_buckets(list(codes))


class Classifier:
    """Embeddings, filters (width, words in, dimension, filters out), biases and output weights."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSION)).astype(np.float32)
        self.filters = [rng.normal(0, 0.3, (w, DIMENSION, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.output = np.abs(rng.normal(0, 0.3, len(WIDTHS) * FILTERS)).astype(np.float32)
        self.offset = np.float32(-1)
        self.shift = 0.0
        self.thresholds: dict[str | None, float] = {}

    def pooled(self, corpus: Corpus) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Highest answer of each filter in each text, the vectors of the distinct words, and all answers
        by width."""
        vectors = self.embedding[corpus.buckets].sum(axis=1)
        top = np.empty((len(corpus.starts), len(self.bias)), np.float32)
        answers = []
        for k, taps in enumerate(self.filters):
            n = len(corpus.codes) - len(taps) + 1
            answer = (vectors @ taps[0])[corpus.codes[:n]]
            for t in range(1, len(taps)):
                answer += (vectors @ taps[t])[corpus.codes[t:t + n]]
            # The last padding words keep a window that starts in one text within it.
            own = np.ones(len(corpus.codes), bool)
            ends = np.append(corpus.starts[1:], len(corpus.codes))
            for back in range(1, len(taps)):
                own[ends - back] = False
            answer[~own[:n]] = -np.inf
            top[:, k * FILTERS:(k + 1) * FILTERS] = np.maximum.reduceat(answer, corpus.starts, axis=0)
            answers.append(answer)
        return top, vectors, answers

    def logits(self, corpus: Corpus) -> np.ndarray:
        top = self.pooled(corpus)[0]
        return np.maximum(top + self.bias, 0) @ self.output + self.offset

    def score(self, corpus: Corpus) -> np.ndarray:
        """Scores 0 to 1, on which :data:`DECISION` is the best single threshold."""
        return 1 / (1 + np.exp(-np.clip(self.logits(corpus).astype(float) - self.shift, -40, 40)))

    def fit(self, texts: list[str], y: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01,
            decay: float = 1e-3, seed: int = 4) -> None:
        """Adam on the logistic loss; max pooling sends each gradient to one window per text and filter."""
        rng = np.random.default_rng(seed)
        names = ["bias", "output", "offset", *range(len(WIDTHS))]
        moments = {n: [0.0, 0.0] for n in names}
        squares = np.full((BUCKETS, 1), 1e-8, np.float32)
        y = np.asarray(y, np.float32)
        batches = [(rows, Corpus([texts[i] for i in rows]))
                   for rows in np.array_split(rng.permutation(len(y)), -(-len(y) // batch))]
        step = 0
        for _ in range(epochs):
            for b in rng.permutation(len(batches)):
                rows, corpus = batches[b]
                top, vectors, answers = self.pooled(corpus)
                hidden = np.maximum(top + self.bias, 0)
                p = 1 / (1 + np.exp(-np.clip(hidden @ self.output + self.offset, -40, 40)))
                wrong = (p - y[rows]) / len(rows)
                back = np.outer(wrong, self.output) * (top + self.bias > 0)
                grads = {"bias": back.sum(axis=0), "output": hidden.T @ wrong + decay * self.output,
                         "offset": wrong.sum()}
                spread = np.zeros_like(vectors)
                ends = np.append(corpus.starts[1:], len(corpus.codes))
                for k, taps in enumerate(self.filters):
                    own, answer = back[:, k * FILTERS:(k + 1) * FILTERS], answers[k]
                    where = np.stack([s + answer[s:min(e, len(answer))].argmax(axis=0)
                                      for s, e in zip(corpus.starts, ends)])
                    grad = decay * taps
                    for t in range(len(taps)):
                        words = corpus.codes[where + t]
                        grad[t] += np.einsum("nf,nfd->df", own, vectors[words])
                        np.add.at(spread, words, own[:, :, None] * taps[t].T[None])
                    grads[k] = grad
                step += 1
                for n in names:
                    m = moments[n]
                    m[0], m[1] = 0.9 * m[0] + 0.1 * grads[n], 0.99 * m[1] + 0.01 * grads[n] ** 2
                    move = rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)
                    if isinstance(n, int):
                        self.filters[n] -= move
                    else:
                        setattr(self, n, getattr(self, n) - move)
                used = np.flatnonzero(np.abs(spread).sum(axis=1))
                for b in corpus.buckets[used].T:  # Adagrad, one rate per bucket
                    np.add.at(squares, b, (spread[used] ** 2).mean(axis=1, keepdims=True))
                for b in corpus.buckets[used].T:
                    np.add.at(self.embedding, b, -0.05 * spread[used] / np.sqrt(squares[b]))

    def calibrate(self, counts: pd.DataFrame, least: int = 40) -> None:
        """Shift the scores so that :data:`DECISION` decides best over all, then find the best
        threshold of each language with at least ``least`` rows of both labels together.

        ``counts`` holds lang, bin (the logit in steps of :data:`BIN`), toxic and n."""
        if not len(counts):
            return
        self.shift = best_threshold(counts) - np.log(DECISION / (1 - DECISION))
        for lang, own in counts.groupby("lang"):
            if own.n.sum() >= least and own.toxic.nunique() == 2:
                self.thresholds[lang] = float(1 / (1 + np.exp(self.shift - best_threshold(own))))


def best_threshold(counts: pd.DataFrame) -> float:
    """The logit with the fewest errors, in the middle of its gap."""
    n = counts.pivot_table("n", "bin", "toxic", "sum", fill_value=0).reindex(columns=[0, 1], fill_value=0).sort_index()
    errors = np.append(0, n[1].cumsum()) + np.append(n[0][::-1].cumsum()[::-1], 0)
    bins = n.index.to_numpy()
    ends = np.concatenate(([bins[0] - 1], bins, [bins[-1] + 1]))
    best = np.flatnonzero(errors == errors.min())
    k = best[(ends[best + 1] - ends[best]).argmax()]
    return float(ends[k] + ends[k + 1]) / 2 * BIN


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2_500, seed: int = 11) -> Classifier | None:
    """Train on ``labels`` (doc_id, toxic 0/1) of documents outside the held-out fold.

    A fifth of them, by a hash of their ids, is kept for the thresholds and scored in full
    where it lies.  About ``per_label`` of each label among the others reach the driver and train
    the network.  ``lang``, if there, only groups the thresholds.  None if either label has no
    document to train on.
    """
    known = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id")).select("doc_id", "toxic")
             .withColumn("apart", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(5)) == 0))
    chosen = labelled_sample(known.filter("not apart").drop("apart"), "doc_id", "toxic", per_label)
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = docs.select("doc_id", "text", lang.alias("lang")).filter(F.col("text").isNotNull())
    # The sample's size is bounded by ``per_label``, so it is broadcast.
    rows = texts.join(F.broadcast(chosen), "doc_id").collect()
    rows = sorted(rows, key=lambda r: (zlib.crc32(f"{seed}:{r.doc_id}".encode()), r.text))
    y = np.array([r.toxic for r in rows])
    if len(set(y)) < 2:
        return None
    model = Classifier()
    model.fit([r.text for r in rows], y)
    counts = (texts.join(known.filter("apart"), "doc_id").groupBy("lang", logit_bin(model)("text").alias("bin"), "toxic")
              .agg(F.count("*").alias("n")))
    model.calibrate(counts.toPandas())
    return model


def per_text(measure: Callable[[Corpus], np.ndarray] | None, kind: str):
    """A column function from a text column to ``measure`` of each text, of the Spark type ``kind``; 0 without
    a measure.  Null counts as empty."""
    @F.pandas_udf(kind)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = np.zeros(len(texts))
            sizes = texts.map(lambda t: len(t or "") + 1).to_numpy()
            # About a million characters at a time bound the memory.
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(np.cumsum(sizes) // 1_000_000)) + 1):
                if measure and len(rows):
                    out[rows] = measure(Corpus(texts.iloc[rows]))
            yield pd.Series(out)

    return measured


def toxicity_score(model: Classifier | None):
    """A column function from a text column to its score; 0 without a model.  Null counts as empty."""
    return per_text(model and model.score, "double")


def logit_bin(model: Classifier):
    """A column function from a text column to the text's logit in steps of :data:`BIN`.

    It is taken from the network's answer, as the score of a very sure answer is rounded to 1 and has no logit."""
    return per_text(lambda corpus: np.rint(np.clip(model.logits(corpus), -40, 40) / BIN), "double")


def score_toxicity(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ``score``."""
    return docs.select("doc_id", toxicity_score(model)("text").alias("score"))


def drop_toxic(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """The rows of ``docs``, all columns, whose score is below their language's threshold
    (:data:`DECISION` for a null or rare language)."""
    name = fresh_name(docs, "_score")
    threshold = F.lit(DECISION)
    if model and "lang" in docs.columns:
        for lang, t in sorted(model.thresholds.items()):
            threshold = F.when(F.col("lang") == lang, F.lit(t)).otherwise(threshold)
    return docs.withColumn(name, toxicity_score(model)("text")).filter(F.col(name) < threshold).drop(name)
