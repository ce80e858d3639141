"""The text operators applied to the corpus tables in a data folder."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import held_out, read_table
from fleetlens.llm.decontamination import contamination
from fleetlens.llm.language import identify_languages, learn_languages
from fleetlens.llm.language_model import score_texts
from fleetlens.llm.mixing import words_taken
from fleetlens.llm.near_duplicates import near_duplicate_groups
from fleetlens.llm.repeated_passages import remove_repeated_passages
from fleetlens.llm.secret_scan import KINDS, find_secrets, spans_digest
from fleetlens.llm.toxicity import DECISION, learn_toxicity, score_toxicity
from fleetlens.llm.url_filter import judge_urls
from fleetlens.llm.vector_codes import encode_vectors, learn_codebooks, with_label_error
from fleetlens.llm.vector_search import top_k_inner

URL_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/"))
QUERY_STRIDE = 50


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern matches and all spans as text."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    @F.pandas_udf("string")
    def digest(spans: pd.Series) -> pd.Series:
        return spans.map(spans_digest)

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    text = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *map(count, KINDS), digest("spans").alias("base_sha256"), text.alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.filter(~held_out("doc_id")))
    return identify_languages(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words, words hit, items found and a digest of their ids."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_inner(vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), 5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url's rule, or by its aliases."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score",
                                              (F.col("score") >= DECISION).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    return words_taken(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that an earlier one already has, and a digest of what remains."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("bigint"), lambda x, y: x + y)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every vector, its label's summed error and a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings")
    books = learn_codebooks(vectors)
    codes = with_label_error(encode_vectors(vectors.select("vec_id", "embedding", "label"), books))
    return codes.select("vec_id", "code", "error", "label_error",
                        F.lit(books.digest() if books else "").alias("codebooks_sha256"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of four fifths of them, and by words alone."""
    apart = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    scores = score_texts(read_table(spark, data_dir, "documents"), ~apart)
    return scores.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
