"""Small made-up documents with the odd cases that every job must bear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Invented texts: mixed scripts, marks, contractions, special tokens as text, long runs.
TEXTS = [
    None, "", "   \n\t ", "The cat's hat, isn't it?", "ÉTÉ été ΑΣ İstanbul ẛ̣",
    "a<|endoftext|>b <|startoftext|>", "x" * 3000, "1234567890 12,5%", "naïve space wide \x1c sep\x85next",
    "日本語のテキスト 中文 😀👍🏽 !!!???", "word " * 9000, "the the the", "the the the", "don't we'll 've 'S",
]


def documents(spark: SparkSession) -> DataFrame:
    """The texts above with a repeated row, a row without id and columns of clashing names."""
    rows = [(i, t, "src0", i) for i, t in enumerate(TEXTS)]
    rows += [rows[3], (None, "no id here", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, task int")
