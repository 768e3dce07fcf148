"""The corpus jobs by table: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devicetrends.llm.bpe import decode_documents, encode_documents, ids_digest
from devicetrends.llm.exact_dedup import exact_duplicates
from devicetrends.llm.language_id import fit_languages, identify_languages
from devicetrends.llm.minhash import minhash_groups
from devicetrends.llm.mixing import mix_sources
from devicetrends.llm.personal_data import KINDS, find_personal_data, written
from devicetrends.llm.quality import fit_quality, score_quality
from devicetrends.llm.simhash import simhash_groups
from devicetrends.llm.tables import read_table, without_blanks
from devicetrends.llm.url_filter import judge_urls
from devicetrends.llm.vector_search import top_k

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
GOOD = 0.3


def vocabulary_path() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return posixpath.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts that share 85 percent of their three-word shingles, and whether it names the group."""
    found = minhash_groups(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of those with equal text."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("text_sha256", F.sha2(without_blanks(F.col("text")), 256))
    return exact_duplicates(docs, carry=("text_sha256",))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, by the inner product of components in 256ths."""
    vectors = read_table(spark, data_dir, "embeddings")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = vectors.where(finite).select("vec_id", scaled.alias("vector"))
    found = top_k(vectors, vectors.where("vec_id % 50 = 0"))
    return found.withColumn("score", F.col("score").cast("long"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), vocabulary_path())
    decoded = decode_documents(encoded, vocabulary_path())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict under the URL rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = judge_urls(read_table(spark, data_dir, "pages"), rules)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~_held_out(4, 2)))
    return identify_languages(docs, model).select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and places of personal data."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = {f"n_{k}": F.size(F.filter("base", _is_kind(i))).cast("long") for i, k in enumerate(KINDS)}
    spans = written(F.array_sort(F.concat("base", "found")))
    return found.withColumns(counts | {"base_sha256": F.sha2(written(F.col("base")), 256), "spans": spans}).drop("base", "found")


def _is_kind(kind: int) -> Callable[[Column], Column]:
    # Spark would fill a second parameter with the span's place in the list.
    return lambda span: span["kind"] == kind


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the documents."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    open_docs, open_labels = docs.where(~_held_out(5, 0)), labels.where(~_held_out(5, 0) & F.col("quality").isNotNull())
    prior = open_labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    good = open_docs.join(open_labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi")
    model = fit_quality(good, open_docs, 0.5 if prior is None else prior)
    scored = score_quality(docs, model)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def _held_out(parts: int, rest: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == rest, F.lit(False))
