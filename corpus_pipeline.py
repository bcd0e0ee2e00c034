"""From raw documents to packed training sequences: filter, deduplicate, redact, pack.

``STAGES`` lists the steps in order. Each takes the session, the documents left by the one before and
the folder of input tables; ``run`` writes every result once, so a later step reads a finished table
and a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfstar.llm.near_duplicates import drop_near_duplicates
from shelfstar.llm.packing import pack_documents
from shelfstar.llm.quality_rules import keep_good
from shelfstar.llm.secret_scan import redact_secrets
from shelfstar.llm.tables import read_table, store


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by marks; every document stays."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place their ids in training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                          with_ids=True)


STAGES = [("quality", quality), ("deduplicate", deduplicate), ("redact", redact), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
