"""From a table of documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is what the stage
before it kept, and returns a DataFrame. ``run`` writes each stage's result to
the shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicetrends.llm.bpe import encode_documents
from devicetrends.llm.exact_dedup import exact_duplicates
from devicetrends.llm.language_id import UNKNOWN, fit_languages, identify_languages
from devicetrends.llm.mixing import mixed_documents
from devicetrends.llm.queries import vocabulary_path
from devicetrends.llm.simhash import without_near_duplicates
from devicetrends.llm.tables import numbered_in, read_table
from devicetrends.session import passing_tables, settled


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go.

    If no document is labelled, there is no language to tell, and all others stay.
    """
    model = fit_languages(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return found.where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    rows = settled(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("whole")))
    found = exact_duplicates(rows.select("row", "whole.doc_id", "whole.text"), carry=("row",))
    return numbered_in(rows, found.where("kept").select("row")).select("whole.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return without_near_duplicates(docs)


def in_target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target weight takes them."""
    return mixed_documents(docs)


def as_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids."""
    return encode_documents(docs, vocabulary_path(), remember=False)


STAGES = [
    ("language ID", in_known_language),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources to target weights", in_target_mix),
    ("BPE encoding", as_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the corpus in a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        with passing_tables():
            kept = stage(spark, docs, data_dir)
            docs = settled(kept, keep=True)
    return docs
