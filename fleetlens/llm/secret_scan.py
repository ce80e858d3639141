"""Secret scans: fixed patterns for common credentials, and probabilistic automata
inferred from labelled credentials for those that no pattern names.

Grammar inference merges states as ALERGIA does, where their continuation frequencies
are statistically compatible.  A state stands for the last symbols read, so the automaton
has a bounded size and Spark counts its continuations over every string of the table.
A candidate's score is its mean log-likelihood per character under the automaton of its
best kind, less that under an automaton of ordinary tokens.

Tokens that no pattern names may be credentials too.  So only those outside every kind's
typical range of length and likelihood count as ordinary, and the score that decides is
chosen on credentials and ordinary tokens that no automaton has seen.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import fresh_name, saved

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = re.compile(r"(?ai)passw|secret|token|api_?key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
# What tells a candidate from plain words: a digit, or capitals amid a word.
MARKED = re.compile(r"[0-9]|[a-z][A-Z]|[A-Z]{2}[a-z]")
# Bytes of lower-case hexadecimal digits become "h", so that a plain substring test finds long runs.
HEX_BYTES = bytes(ord("h") if chr(b) in "0123456789abcdef" else 32 for b in range(256))

SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def pattern_spans(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, credential)`` of every pattern match, in order of start, then kind."""
    found = []
    if ASSIGN_WORDS.search(text):
        found += [(*m.span(), "assign", m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access", m[0]) for m in ACCESS.finditer(text)]
    if b"h" * 32 in text.encode("utf-8", "surrogatepass").translate(HEX_BYTES):
        found += [(*m.span(), "hex", m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, taken: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str]]:
    """Unbroken tokens, other than plain words, that no pattern match overlaps."""
    return [(*m.span(), m[0]) for m in CANDIDATE.finditer(text)
            if MARKED.search(m[0]) and not any(s[0] < m.end() and m.start() < s[1] for s in taken)]


def _class_table() -> dict[int, str]:
    """Symbols of the automata: decimal digits, hexadecimal letters and other letters by
    case, and punctuation as itself.  The symbols of a string stand for themselves, too."""
    table = {ord(c): "0" for c in "0123456789"}
    for first, hexes, rest in (("a", "a", "x"), ("A", "A", "X")):
        for k in range(26):
            table[ord(first) + k] = hexes if k < 6 else rest
    return table


CLASSES = _class_table()
SYMBOLS = 6 + 6  # classes of letters and digits, punctuation, and the end
START, END = "^", "$"
# A state knows this many symbols back.
MEMORY = 3


def grams(string: str) -> list[str]:
    """Every symbol of the string and its end, each after the :data:`MEMORY` symbols before it."""
    symbols = START * MEMORY + string.translate(CLASSES) + END
    return [symbols[i:i + MEMORY + 1] for i in range(len(string) + 1)]


class Automaton:
    """A deterministic automaton with a probability for each continuation.

    ``states`` maps the symbols that a state stands for to the log-probabilities of what
    follows, with "" for a symbol never seen there.  The longest known end of what was read is
    the current state."""

    def __init__(self, counts: Counter, alpha: float = 0.05):
        """``counts`` tells how often each of the strings' :func:`grams` occurs."""
        follow = defaultdict(Counter, {"": Counter()})
        for gram, n in counts.items():
            for k in range(MEMORY + 1):
                follow[gram[k:-1]][gram[-1]] += n
        bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.states: dict[str, dict[str, float]] = {}
        self.known: dict[str, float] = {}  # log-probabilities of the grams met so far
        for context in sorted(follow, key=lambda c: (len(c), c)):
            own, n = follow[context], follow[context].total()
            if context:  # merged with the state that remembers less, if compatible
                other = follow[self.state(context)]
                gap = bound * (1 / math.sqrt(n) + 1 / math.sqrt(other.total()))
                if all(abs(own[c] / n - other[c] / other.total()) <= gap for c in other):
                    continue
            self.states[context] = {c: math.log((k + 1) / (n + SYMBOLS)) for c, k in own.items()} | {"": math.log(1 / (n + SYMBOLS))}

    def state(self, context: str) -> str:
        while context not in self.states:
            context = context[1:]
        return context

    def score(self, string: str) -> float:
        """Mean log-likelihood per symbol, the end included."""
        total = 0.0
        for gram in grams(string):
            if gram not in self.known:
                after = self.states[self.state(gram[:-1])]
                self.known[gram] = after.get(gram[-1], after[""])
            total += self.known[gram]
        return total / (len(string) + 1)


# Scores are counted in steps of this size.
STEP = 0.001
# A wrongly marked token counts as much as this many missed credentials.
FALSE_COST = 10
# Score that decides while there are no ordinary tokens to compare with.
FIRST_THRESHOLD = 0.5
# Share of a kind's credentials at either end that its typical range leaves out.
UNUSUAL = 0.005
ORDINARY = "ordinary"

Tally = dict[tuple[str, bool], Counter]
Measure = Callable[[str, str], Iterable[str | int]]


def separating_score(credentials: Counter, ordinary: Counter) -> float:
    """The score with the smallest sum of missed credentials and :data:`FALSE_COST` times passed ordinary
    tokens, each as a share, in the middle of its gap.  Both are counts by score in steps."""
    steps = sorted(credentials | ordinary)
    shares = [credentials[s] / credentials.total() - FALSE_COST * ordinary[s] / ordinary.total() for s in steps]
    costs = list(accumulate(shares, initial=FALSE_COST))
    steps.append(steps[-1] + 1)  # a score above all marks nothing
    best = min(range(1, len(steps)), key=lambda i: (costs[i], steps[i - 1] - steps[i]))
    return (steps[best - 1] + steps[best]) / 2 * STEP


def typical_range(counts: Counter) -> tuple[int, int]:
    """The lowest and highest number, without the share :data:`UNUSUAL` at either end."""
    def first(numbers: list[int]) -> int:
        below = accumulate(counts[x] for x in numbers)
        return next(x for x, n in zip(numbers, below) if n > UNUSUAL * counts.total())

    return first(sorted(counts)), first(sorted(counts, reverse=True))


def tally(rows: Iterable[tuple[str, str, bool, int]], measure: Measure) -> Tally:
    """How often ``measure(kind, value)`` gives each item, over rows of kind, value, whether it is held back, and how
    often it counts."""
    found: Tally = defaultdict(Counter)
    for kind, value, held, n in rows:
        counts = found[kind, bool(held)]
        for item in measure(kind, value):
            counts[item] += n
    return found


def table_tally(strings: DataFrame, measure: Measure) -> Tally:
    """:func:`tally` of a table.  Only the sums reach the driver: one row for each different item."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = tally((r for rows in batches for r in zip(rows["kind"], rows["value"], rows["held"], rows["n"])), measure)
        yield pd.DataFrame([(*key, str(item), n) for key, items in found.items() for item, n in items.items()],
                           columns=["kind", "held", "item", "n"])

    sums = strings.mapInPandas(counted, "kind string, held boolean, item string, n bigint").groupBy("kind", "held", "item").agg(F.sum("n").alias("n"))
    out: Tally = defaultdict(Counter)
    for kind, held, item, n in sums.collect():
        out[kind, held][item] = n
    return out


def part(found: Tally, kind: str, held: bool) -> Counter:
    """A kind's counts from the strings held back or from the others; where there are none, from the rest."""
    return found.get((kind, held)) or found.get((kind, not held)) or Counter()


def numbers(counts: Counter) -> Counter:
    return Counter({int(item): n for item, n in counts.items()})


class Grammar:
    """One automaton for each kind of credential, one of ordinary tokens, and the score that decides."""

    def __init__(self, credentials: dict[str, list[str]], tokens: list[str]):
        """Learn from strings in random order; a fifth of each kind is held back."""
        rows = [(kind, value, i % 5 == 0, 1) for kind, values in [*credentials.items(), (ORDINARY, tokens)] for i, value in enumerate(values)]
        self._learn(lambda measure, ordinary: tally([r for r in rows if (r[0] == ORDINARY) == ordinary], measure))

    @classmethod
    def of_table(cls, strings: DataFrame) -> Grammar:
        """Learn from all rows of ``strings``: kind, value, whether it is held back (held), and how often it counts (n)."""
        grammar = cls.__new__(cls)
        grammar._learn(lambda measure, ordinary: table_tally(
            strings.filter(F.col("kind") == ORDINARY if ordinary else F.col("kind") != ORDINARY), measure))
        return grammar

    def _learn(self, count: Callable[[Measure, bool], Tally]) -> None:
        """``count`` makes the tally of a measure over all credentials, or over all ordinary tokens."""
        found = count(lambda kind, value: grams(value), False)
        kinds = {kind: Automaton(part(found, kind, False)) for kind in sorted({kind for kind, _ in found})}

        sizes = count(lambda kind, value: [len(value)], False)
        scores = count(lambda kind, value: [round(kinds[kind].score(value) / STEP)], False)
        typical = {}
        for kind in kinds:
            low, high = (x * STEP for x in typical_range(numbers(part(scores, kind, True))))
            slack = (high - low) / 2 + 0.02
            typical[kind] = (*typical_range(numbers(sizes[kind, True] + sizes[kind, False])), low - slack, high + slack)

        def is_ordinary(token: str) -> bool:
            return not any(a <= len(token) <= b and low <= kinds[k].score(token) <= high for k, (a, b, low, high) in typical.items())

        found = count(lambda _, token: grams(token) if is_ordinary(token) else [], True)
        self.kinds, self.ordinary = kinds, Automaton(part(found, ORDINARY, False))

        score = self.score
        known = count(lambda kind, value: [round(score(value) / STEP)], False)
        known = sum((numbers(part(known, kind, True)) for kind in kinds), Counter())
        others = count(lambda _, token: [round(score(token) / STEP)] if is_ordinary(token) else [], True) if known else {}
        others = numbers(part(others, ORDINARY, True))
        self.threshold = separating_score(known, others) if known and others else FIRST_THRESHOLD

    def score(self, token: str) -> float:
        return max((a.score(token) for a in self.kinds.values()), default=-math.inf) - self.ordinary.score(token)


def learn_grammar(docs: DataFrame, seed: int = 5) -> Grammar:
    """Infer the automata from all documents.

    The pattern matches in them are the labelled credentials; the other candidates are
    mostly ordinary tokens.  Each different string counts once; a fifth, by a hash, is held back
    from the automata.  Only their symbols are saved to be read several times, no credential.
    """
    @F.pandas_udf("array<struct<kind:string,value:string>>")
    def strings(texts: pd.Series) -> pd.Series:
        def of(text):
            spans = pattern_spans(text)
            return ([{"kind": k, "value": v} for _, _, k, v in spans]
                    + [{"kind": ORDINARY, "value": v} for _, _, v in candidates(text, spans)])
        return texts.map(of)

    found = docs.filter(F.col("text").isNotNull()).select(F.explode(strings("text")).alias("s")).select("s.*").distinct()
    held = F.pmod(F.xxhash64("value", F.lit(seed)), F.lit(5)) == 0
    symbols = F.translate("value", "".join(map(chr, CLASSES)), "".join(CLASSES.values()))
    counts = found.groupBy("kind", symbols.alias("value"), held.alias("held")).agg(F.count("*").alias("n"))
    return Grammar.of_table(saved(counts, "token-symbols"))


def secret_spans(grammar: Grammar):
    """A column function from a text column to its secrets: ``kind``, ``start`` and ``end`` (code
    points, end exclusive) and ``score``.

    Pattern matches have the kinds ``assign``, ``access`` and ``hex`` and no
    score; other candidates that the grammar takes for credentials have the kind
    ``format``.  Spans are ordered by start, then kind; those of different
    patterns may overlap.  Null and empty texts have none.
    """
    shared = grammar

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text in texts:
                base = pattern_spans(text or "")
                rows = [(s, KINDS.index(k), e, k, None) for s, e, k, _ in base]
                for s, e, token in candidates(text or "", base):
                    if (score := shared.score(token)) > shared.threshold:
                        rows.append((s, len(KINDS), e, "format", score))
                out.append([{"kind": k, "start": s, "end": e, "score": p} for s, _, e, k, p in sorted(rows, key=lambda r: r[:2])])
            yield pd.Series(out)

    return spans


def find_secrets(docs: DataFrame, grammar: Grammar | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and its secrets as ``spans``."""
    found = secret_spans(grammar or learn_grammar(docs))
    return docs.select("doc_id", found("text").alias("spans"))


def redact(text: str | None, spans, mark: str) -> str | None:
    """The text with every span, overlapping ones together, replaced by ``mark``."""
    if text is None or spans is None or not len(spans):
        return text
    out, at = [], 0
    for s in spans:
        if s["start"] >= at:
            out += [text[at:s["start"]], mark]
        at = max(at, s["end"])
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, grammar: Grammar | None = None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by ``mark``; ``n_chars``, if there, follows.

    All rows and columns stay; null texts stay null.
    """
    found = secret_spans(grammar or learn_grammar(docs))
    spans, clean = fresh_name(docs, "_spans"), fresh_name(docs, "_clean")

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([redact(t, s, mark) for t, s in zip(texts, spans)], dtype=object)

    out = docs.withColumn(spans, found("text")).withColumn(clean, cleaned("text", spans))
    changed = F.size(spans) > 0
    out = out.withColumn("text", F.when(changed, F.col(clean)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return out.drop(spans, clean)


def spans_digest(spans) -> str:
    """SHA-256 of the pattern spans, as ``kind:start:end`` joined by commas."""
    text = ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans if s["kind"] in KINDS)
    return hashlib.sha256(text.encode()).hexdigest()
