"""Text operators on small rows made up for the tests, odd rows included."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetlens.llm import mixing, near_duplicates, quotations, repeated_passages, secret_scan, toxicity, url_filter
from fleetlens.llm.common import prepare
from fleetlens.llm.decontamination import contamination, drop_contaminated
from fleetlens.llm.language import identify_languages, learn_languages
from fleetlens.llm.suffix_array import permuted_common_prefixes, suffix_array
from fleetlens.llm.vector_search import top_k_inner

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def table(spark, rows):
    """Documents with an extra column that clashes with result names."""
    prepare(spark)
    return spark.createDataFrame([(i, t, lang, src, None if t is None else len(t), 1.0) for i, t, lang, src in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    base = words(1, 80)
    return table(spark, [(1, base, "en", "a"), (2, base, "en", "a"), (3, base + " " + words(2, 5), None, None),
                         (4, words(3, 60), "de", "b"), (5, "", "de", "b"), (6, None, "en", None), (7, "a" * 70_000, "en", "a"),
                         (7, "a" * 70_000, "en", "a"), (None, words(4, 30), "en", "a"), (9, words(5, 20_000), "fr", "c"), (10, "!?", None, "c")])


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, []).limit(0)


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(0)
    for _ in range(200):
        text = np.tile(rng.integers(97, 100, rng.integers(1, 30)).astype(np.uint8), 2)
        raw, order = text.tobytes(), suffix_array(text)
        assert list(order) == sorted(range(len(raw)), key=lambda i: raw[i:])
        shared = permuted_common_prefixes(text, order)
        for a, b in zip(order, order[1:]):
            x, y = raw[a:], raw[b:]
            assert shared[b] == next((k for k in range(min(len(x), len(y))) if x[k] != y[k]), min(len(x), len(y)))


def test_repeated_passages_match_brute_force(odd):
    got = sorted((r.doc_id is None, r.doc_id or 0, r.kept) for r in repeated_passages.remove_repeated_passages(odd).collect())
    seen, want = {}, []
    rows = sorted(odd.collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    for r in rows:
        raw = (r.text or "").encode()
        gone, key = bytearray(len(raw)), (r.doc_id is None, r.doc_id or 0)
        for k in range(len(raw) - 49):
            if seen.setdefault(raw[k:k + 50], key) < key:
                gone[k:k + 50] = b"\1" * 50
        want.append((*key, bytes(c for c, g in zip(raw, gone) if not g)))
    assert got == sorted(want)


def test_near_duplicates_group_by_similarity(odd):
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(odd).collect()}
    assert {(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (5, 5, True), (6, 6, True), (7, 7, True), (None, None, True)} <= got
    assert near_duplicates.drop_near_duplicates(odd).columns == odd.columns


def test_copies_that_resemble_only_their_original_follow_it(spark):
    # Copies of one text, each with words added, dropped and replaced in places of its own; made up for the test.
    rng, base = random.Random(3), words(6, 600).split()
    rows = [(500, " ".join(base), "en", "a")]
    for k in range(300):
        text = list(base)
        for at in sorted(rng.sample(range(5, 595), 14), reverse=True):
            old, new = rng.choice([(0, 1), (1, 0), (1, 1)])
            text[at:at + old] = [f"w{k}x{at}"] * new
        rows.append((k + 1000, " ".join(text), "en", "a"))
    got = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    assert {r.component_id for r in got} == {500}


def test_documents_that_agree_on_two_bands_are_neighbours(spark):
    # Documents 10 and 30 agree on the first two bands; others lie between them by size in either bucket.
    def bands(doc, first, second):
        return [first, second, *(1000 * doc + k for k in range(2, near_duplicates.BANDS))]

    rows = [(doc, 100 + doc, bands(doc, 7, 8)) for doc in (10, 30)]
    rows += [(doc, 100 + doc, bands(doc, 7, 1000 * doc + 1)) for doc in (1, 15, 20)]
    rows += [(doc, 100 + doc, bands(doc, 1000 * doc, 8)) for doc in (2, 16, 21)]
    pairs = near_duplicates.candidate_pairs(spark.createDataFrame(rows, "doc bigint, n bigint, bands array<bigint>"))
    assert (10, 30) in {tuple(r) for r in pairs.collect()}


def test_secrets_are_found_and_redacted(spark, odd):
    # Credentials made up for the test.
    text = 'x PASSWORD = "abcdefgh1" y token: short AKIAABCDEFGHIJKL12 ' + "0f" * 20
    docs = table(spark, [(1, text, "en", "a"), (2, None, None, None), (3, "nothing here", "en", "a")])
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert found == {1: [("assign", 'PASSWORD = "abcdefgh1'), ("access", "AKIAABCDEFGHIJKL12"), ("hex", "0f" * 20)], 2: [], 3: []}
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert clean == {1: 'x [secret]" y token: short [secret] [secret]', 2: None, 3: "nothing here"}
    assert secret_scan.redact_secrets(odd).count() == odd.count()


def test_automaton_prefers_its_own_format():
    rng = random.Random(1)
    keys = ["KEY-" + "".join(rng.choices("0123456789", k=12)) for _ in range(300)]
    ordinary = [words(k, 3).replace(" ", "") + "1" for k in range(300)]
    grammar = secret_scan.Grammar({"assign": keys[:200]}, ordinary)
    assert all(grammar.score(k) > grammar.threshold for k in keys[200:])


def test_contamination_counts_words_in_windows(spark, odd):
    item = words(8, 12)
    docs = table(spark, [(1, "X, " + item.upper().replace(" ", "; ") + ". é", "en", "a"), (2, item[:20], "en", "a"), (3, None, None, None)])
    bench = spark.createDataFrame([(1, item), (2, "only, two"), (3, None), (4, ""), (None, item)], "item_id bigint, text string")
    got = {r.doc_id: r for r in contamination(docs, bench).collect()}
    assert (got[1].n_words, got[1].n_hit, got[1]["items"]) == (14, 12, ["1"]) and got[3].n_words == 0
    span = got[1].spans[0]
    assert docs.filter("doc_id = 1").first().text[span.start:span.end].lower().replace(";", "") == item
    assert sorted(r.doc_id for r in drop_contaminated(docs, bench).collect()) == [2, 3]
    assert drop_contaminated(odd, bench.limit(0)).count() == odd.count()


def test_languages_are_told_apart(spark, odd, empty):
    alphabets = {"en": "abcde", "de": "abcxy", "fr": "mnopq", "es": "mnorst"}
    rng = random.Random(2)
    rows = [(k, "".join(rng.choices(alphabets[lang] + " ", k=300)), lang, "a") for k in range(200) for lang in [list(alphabets)[k % 4]]]
    docs = table(spark, rows)
    model = learn_languages(docs.filter("doc_id < 150"))
    truth = {i: lang for i, _, lang, _ in rows}
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs.filter("doc_id >= 150"), model).collect()}
    assert all(truth[i] == p for i, p in got.items())
    assert {r.lang_pred for r in identify_languages(odd.filter("doc_id in (5, 6, 10)"), model).collect()} == {"und"}
    assert learn_languages(empty) is None


def test_toxicity_finds_the_marked_word(spark, odd, empty):
    rows = [(k, words(k, 40) + (" vilegrub " if k % 2 else " ") + words(k + 999, 9), "en", "a") for k in range(400)]
    docs = table(spark, rows)
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    kept = {r.doc_id for r in toxicity.drop_toxic(docs.filter("doc_id >= 300"), model).collect()}
    assert len(kept ^ set(range(300, 400, 2))) <= 3
    assert toxicity.score_toxicity(odd, model).filter("score between 0 and 1").count() == odd.count()
    assert toxicity.learn_toxicity(empty, labels) is None


def test_mix_reaches_targets_and_repeats_at_most_thrice(spark, odd, empty):
    docs = table(spark, [(k, words(k, 50 + k % 90), "en", ["a", "b", "c", None][k * k % 4]) for k in range(600)])
    got = mixing.words_taken(docs, block_words=16).collect()
    by = {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        by.setdefault((r.source_size, r.target), []).append(r.taken)
    assert len(got) == 600 and all(abs(sum(v) - t) < 0.05 * t + 48 for (_, t), v in by.items())
    blocks = mixing.mix_sources(docs, block_words=16)
    assert sum(len(r.text.split()) for r in blocks.collect()) == sum(r.taken for r in got)
    assert mixing.words_taken(odd).count() == odd.count() and mixing.words_taken(empty).count() == 0


def test_small_sources_reach_their_targets(spark):
    docs = table(spark, [(1, words(1, 20), "en", "a"), (2, words(2, 130), "en", "b"), *((k, words(k, 500), "en", "c") for k in range(3, 30))])
    taken = {r.doc_id: (r.taken, r.target) for r in mixing.words_taken(docs).collect()}
    assert taken[1] == (60, 60) and taken[2] == (390, 390)


def test_permutation_is_one_to_one():
    for n in (1, 2, 7, 100, 1025):
        assert sorted(mixing.permuted(np.arange(n), n, 5)) == list(range(n))


def test_top_k_matches_brute_force(spark):
    prepare(spark)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 8)).round(2)
    x[50:60] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {}
    for r in top_k_inner(df, df.filter("vec_id % 50 = 0"), 5, shard_rows=64, block_rows=3).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    q = np.floor(256 * x).astype(int)
    want = {i: dict(enumerate(sorted(((j, int(q[i] @ q[j])) for j in range(300) if j != i), key=lambda t: (-t[1], t[0]))[:5], 1))
            for i in range(0, 300, 50)}
    assert got == want
    assert top_k_inner(df.limit(0), df.limit(0)).count() == 0


def test_urls_follow_rules_and_aliases(spark):
    rules = [("allow", "com", "/"), ("block", "bad.com", "/x/"), ("block", "net", "/")]
    pages = spark.createDataFrame([
        (1, "https://A.com/p?q", None), (2, "http://www.bad.com/x/1#t", ""), (3, "http://org.org/a", '<link href="http://n.net/b" rel="canonical">'),
        (4, "http://m.org.org/a", None), (5, None, None), (6, "no scheme", "x"), (7, "http://free.org/", None), (8, "http://a.com", None)],
        "page_id int, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages.union(pages.filter("page_id = 3")), rules).collect()}
    assert got == {1: ("a.com", "/p", "com/", "allow"), 2: ("www.bad.com", "/x/1", "bad.com/x/", "block"),
                   3: ("org.org", "/a", None, "allow"), 4: ("m.org.org", "/a", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("free.org", "/", None, "allow"), 8: ("a.com", "", None, "allow")}
    more = pages.union(spark.createDataFrame([(9, "http://n.net/b", None)], pages.schema))
    assert {r.page_id for r in url_filter.judge_urls(more, rules).filter("verdict = 'block'").collect()} == {2, 3, 4, 9}


def test_replies_follow_what_they_quote(spark):
    # Chat turns made up for the test.
    rows = [(1, 1, "user", "How are you?\nFine day."), (1, 2, "user", "Another topic"), (1, 3, "assistant", "> fine  day.\nIndeed"),
            (1, 4, "user", "> > Fine day.\n> Indeed\nBye"), (None, 1, None, None), (2, None, "user", "> x"), (1, 2, "user", "Another topic")]
    got = quotations.order_by_replies(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert len(got) == 6
    assert [(r.turn, r.reply_to, r.text) for r in sorted((r for r in got if r.conv_id == 1), key=lambda r: r.position)] == [
        (1, None, "How are you?\nFine day."), (3, 1, "Indeed"), (4, 3, "Bye"), (2, None, "Another topic")]


def _replies(spark, texts):
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts, 1)]
    got = quotations.order_by_replies(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    return {r.turn: r.reply_to for r in got.collect() if r.reply_to}


def test_quotations_lead_to_the_latest_origin_at_any_level(spark):
    # Chat turns made up for the test.
    assert _replies(spark, ["Tea?", "Yes.", "Cake?", "Yes.", "> Yes.\nGood"]) == {5: 4}
    assert _replies(spark, ["One\n\ntwo", "Other", "> > one\n> >\n> > Two\nDeep only"]) == {3: 1}
    # The whole passage is from turn 1, though turn 2 has one of its lines, too.
    assert _replies(spark, ["Same\nand a long second line", "Same", "> same\n> and a long second line\nSo"]) == {3: 1}
    assert _replies(spark, ["a b", "> a b\nc", "> > a b\n> c\nd", "> never said\ne", "> f\nf"]) == {2: 1, 3: 2}


def test_pages_with_other_queries_are_no_aliases(spark):
    link = '<link rel="canonical" href="http://bad.net/x">'
    pages = spark.createDataFrame([(1, "http://forum.org/show?id=1", link), (2, "http://forum.org/show?id=2", None), (3, "http://bad.net/x#top", None),
                                   (4, "https://www.forum.org/show?id=1#end", None)], "page_id int, url string, html string")
    got = url_filter.judge_urls(pages, [("block", "bad.net", "/")])
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "allow", 3: "block", 4: "block"}


def test_related_languages_are_told_apart_by_pairs(spark):
    # Three made-up languages of one family; each shares half of its letters with either of the others.
    alphabets = {"da": "abcdefgh", "nb": "abcdijkl", "sv": "efghijkl", "fr": "mnopqrst"}
    rng, names = random.Random(5), ["da", "nb", "sv", "fr"]
    rows = [(k, "".join(rng.choices(alphabets[names[k % 4]] + " ", k=200)), names[k % 4], "a") for k in range(240)]
    docs = table(spark, rows)
    model = learn_languages(docs.filter("doc_id < 160"))
    assert set(model.members) == {"germanic"} and len(model.members["germanic"]) == 3
    got = identify_languages(docs.filter("doc_id >= 160"), model).collect()
    assert len(got) == 80 and all(r.lang_pred == names[r.doc_id % 4] and 0 <= r.score <= 1 for r in got)
