"""Language identification in two steps: the language family, then the language in it.

Linear support vector machines over hashed character trigrams tell the families
apart; within a family, a machine for each pair of languages learns only what
separates the two, and the languages are chosen by vote.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import labelled_sample

# Families of the more common written languages; one that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
N_FEATURES = 1 << 12
UNDETERMINED = "und"


def family_of(lang: str) -> str:
    return next((f for f, langs in FAMILIES.items() if lang in langs), lang)


def letters(text: str | None) -> bytes:
    """Lower-case UTF-8 of the text with each ASCII byte that is no letter turned into a blank."""
    raw = (text or "").lower().encode("utf-8", "surrogatepass")
    return raw.translate(LETTER_BYTES)


LETTER_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def features(text: str | None) -> np.ndarray:
    """Unit vector of the square roots of hashed byte trigram counts over the whole text."""
    data = np.frombuffer(b" " + letters(text) + b" ", np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(N_FEATURES, np.float32)
    grams = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    counts = np.sqrt(np.bincount((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20),
                                 minlength=N_FEATURES)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def one_against_rest(y: np.ndarray, n_classes: int) -> np.ndarray:
    """A machine for each class: 1 for its rows, -1 for all others."""
    return np.where(y[:, None] == np.arange(n_classes), 1.0, -1.0).astype(np.float32)


def one_against_one(y: np.ndarray, n_classes: int) -> np.ndarray:
    """A machine for each pair of classes: 1 for rows of the first, -1 for the second; 0 rows take no part."""
    first, second = np.triu_indices(n_classes, 1)
    return (y[:, None] == first).astype(np.float32) - (y[:, None] == second)


def train_svm(x: np.ndarray, sign: np.ndarray, steps: int = 150, decay: float = 1e-4) -> np.ndarray:
    """Linear machines (squared hinge loss) by accelerated gradient descent.

    ``sign`` has a column for each machine: 1 and -1 for the rows of its two sides, which
    weigh the same whatever their numbers of rows, and 0 for the rest.  Rows of the
    result are machines; the last column is the bias.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    sides = [(side, 0.5 / np.maximum(1, side.sum(axis=0))) for side in (sign > 0, sign < 0)]
    weight = sum(side * share for side, share in sides).astype(np.float32)
    w = np.zeros((sign.shape[1], x.shape[1]), np.float32)
    ahead, rate = w.copy(), 0.25
    for t in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead.T))
        grad = -2 * (weight * sign * slack).T @ x + decay * ahead
        new = ahead - rate * grad
        ahead, w = new + t / (t + 3) * (new - w), new
    return w


def margins(machines: np.ndarray, x: np.ndarray) -> np.ndarray:
    return x @ machines[:, :-1].T + machines[:, -1]


def vote(machines: np.ndarray, x: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of each row that wins most of its pairs, and a confidence from its closest pair.

    Equal votes are decided by the sum of the margins, then by the order of the classes.
    """
    first, second = np.triu_indices(n_classes, 1)
    lead = np.zeros((len(x), n_classes, n_classes), np.float32)
    lead[:, first, second] = margins(machines, x)
    lead -= lead.transpose(0, 2, 1)
    # The margins of a class add less than one vote.
    best = ((lead > 0).sum(axis=2) + np.tanh(lead).sum(axis=2) / (2 * n_classes)).argmax(axis=1)
    own = lead[np.arange(len(x)), best]
    own[np.arange(len(x)), best] = np.inf
    return best, 1 / (1 + np.exp(-3 * own.min(axis=1)))


class LanguageModel:
    """``families`` machines choose a family, the pairs of ``members[family]`` a language in it."""

    def __init__(self, x: np.ndarray, langs: list[str]):
        langs_of = {}
        for lang in sorted(set(langs)):
            langs_of.setdefault(family_of(lang), []).append(lang)
        self.names, self.langs_of = sorted(langs_of), langs_of
        family = np.array([self.names.index(family_of(lang)) for lang in langs])
        self.families = train_svm(x, one_against_rest(family, len(self.names))) if len(self.names) > 1 else None
        self.members = {}
        for f, own in langs_of.items():
            if len(own) > 1:
                rows = np.array([family_of(lang) == f for lang in langs])
                y = np.array([own.index(lang) for lang, r in zip(langs, rows) if r])
                self.members[f] = train_svm(x[rows], one_against_one(y, len(own)))

    def _families(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best family of each row, and a confidence from the lead over the second."""
        if self.families is None:
            return np.zeros(len(x), int), np.ones(len(x))
        found = margins(self.families, x)
        order = np.sort(found, axis=1)
        return found.argmax(axis=1), 1 / (1 + np.exp(-3 * (order[:, -1] - order[:, -2])))

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        family, sure = self._families(x)
        out = np.empty(len(x), object)
        for k, name in enumerate(self.names):
            rows, langs = np.flatnonzero(family == k), np.array(self.langs_of[name], object)
            out[rows] = langs[0]
            if len(rows) and name in self.members:
                own, within = vote(self.members[name], x[rows], len(langs))
                out[rows] = langs[own]
                sure[rows] *= within
        return list(out), sure


def learn_languages(docs: DataFrame, per_language: int = 500) -> LanguageModel | None:
    """Fit the machines on about ``per_language`` documents of each ``lang``; None if no
    document has both a language and a letter."""
    sample = labelled_sample(docs.filter(F.col("text").rlike(r"\p{L}")), "doc_id", "lang", per_language)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).astype(np.float16).tobytes())

    rows = sample.select("lang", packed("text").alias("x")).collect()
    if not rows:
        return None
    x = np.stack([np.frombuffer(r.x, np.float16) for r in rows]).astype(np.float32)
    return LanguageModel(x, [r.lang for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``lang_pred`` and its confidence ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if there is no model.  Repeated rows give repeated results.
    """
    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
            for at in range(0, len(known), 256):
                rows = known[at:at + 256]
                lang[rows], score[rows] = model.predict(np.stack([features(texts.iloc[i]) for i in rows]))
            yield pd.DataFrame({"lang_pred": lang, "score": score})

    return docs.select("doc_id", predicted("text").alias("p")).select("doc_id", "p.*")
