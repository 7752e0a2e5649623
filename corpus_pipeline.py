"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame; the result of each is
written as a Parquet table and read again as the documents of the next.  The last stage
returns training data: the pieces of a sequence, in order of their offsets, are its tokens.

The stages take a null text for an empty one, treat repeated rows and rows without a doc_id
as documents of their own (near-duplicate removal keeps one of each group), carry further
columns along up to the last stage, and give no rows for an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.llm import near_texts, packing, pii, quality
from fleetscope.llm.tokens import default_tokenizer
from fleetscope.session import materialize, read_table

NEAR_PERCENT = 80  # common word shingles from which on only one of two texts is trained on


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.passing(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-equal texts."""
    return near_texts.without_near_duplicates(docs, least_percent=NEAR_PERCENT)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.redacted(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of the documents, in pieces with their places in sequences of 4096 ids."""
    return packing.pack(docs, default_tokenizer(), with_ids=True)


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i + 1 < len(STAGES):
            docs = materialize(docs)
    return docs
