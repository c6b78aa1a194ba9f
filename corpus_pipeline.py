"""Clean a corpus of documents and pack it into training batches.

Each stage takes the documents that the one before has kept, which are written
as Parquet in between:

1. toxicity: documents that the toxicity model rejects go;
2. line dedup: lines that a source repeats on many documents are cut out;
3. near duplicates: one document of each SimHash group stays;
4. personal data: e-mail and network addresses, card and phone numbers are masked;
5. packing: every document is assigned to a batch of texts of similar length.

The result has one row for each document that is left: its batch and its cleaned text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmark.llm.corpus import read_documents, stored
from trailmark.llm.lines import drop_boilerplate_lines
from trailmark.llm.packing import pack_by_length
from trailmark.llm.pii import fit_crf, redact_personal_data
from trailmark.llm.simhash import keep_one_per_group
from trailmark.llm.toxicity import drop_toxic, fitted_without_fold


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, fitted_without_fold(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_boilerplate_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_group(docs, shingle_words=3, max_distance=2)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact_personal_data(docs, fit_crf(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_by_length(docs, keep=("source", "lang", "text"))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
