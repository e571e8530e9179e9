"""From raw documents to training sequences, in five stages.

Each stage gets what the one before has kept. The first one gives every row a number, in the order of
doc_id, by which the others tell rows apart: a doc_id may be missing or occur more than once. ``run`` writes every
stage's result as Parquet in the shared workspace and reads it back for the next; what a stage has worked with is
deleted as soon as its result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.llm.exact_dedup import drop_copies
from tickerlake.llm.frames import finished, numbered
from tickerlake.llm.ngram_join import drop_similar
from tickerlake.llm.packing import pack_documents
from tickerlake.llm.quality import drop_poor
from tickerlake.llm.substring_dedup import cut_repeats
from tickerlake.session import load

#: The column that holds a row's number; documents may not have one of this name.
ROW = "__row"


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Number the rows and drop documents that look like those labelled as poor."""
    return drop_poor(numbered(docs, "doc_id", ROW), load(spark, folder, "labels"), ROW)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents that are equal but for white space."""
    return drop_copies(docs, ROW)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents that share four fifths of their runs of five words."""
    return drop_similar(docs, ROW)


def keep_first_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return cut_repeats(docs, doc_id=ROW)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 4096."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_distinct),
    ("near copies", keep_dissimilar),
    ("repeated passages", keep_first_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Of the tables written on the way none is left."""
    def result(stages: list) -> DataFrame:
        if not stages:
            return load(spark, sf_dir, "documents")
        *before, (name, stage) = stages
        return finished(spark, lambda: stage(spark, result(before), sf_dir), name.replace(" ", "_"))

    return result(STAGES)
