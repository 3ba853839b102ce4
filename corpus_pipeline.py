"""From raw documents to a tokenized training mixture.

Toxic documents go, then exact copies, then near copies; what is left is mixed
to the target weights of its sources and encoded.  Each stage takes
``(spark, docs, folder)``, works on all rows its predecessor kept, and returns
rows with the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from codetrail.llm.exact_copies import without_copies
from codetrail.llm.mixing import mixed_rows
from codetrail.llm.near_copies import one_of_each
from codetrail.llm.texts import read_corpus, written
from codetrail.llm.toxicity import without_toxic
from codetrail.llm.word_bpe import token_digests


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_toxic(docs, read_corpus(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed_rows(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "ids")


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_copies), ("near copies", drop_near_copies),
          ("source mixture", mix_sources), ("token ids", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage's result is
    written to the shared folder and read by the next."""
    docs = read_corpus(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "pipeline")
    return STAGES[-1][1](spark, docs, folder)
