"""A training corpus from raw documents: filter, identify, remove copies, mask secrets, pack.

Every stage takes the rows that the stage before it kept.  ``run`` stores the result of
each stage in the shared folder of the session and reads it back for the next one, so a
lost executor costs at most the stage it worked on.

Null and empty texts have too few words for the quality rules and go there.  Of repeated rows
one stays, like of other copies.  Columns that a stage does not need pass through unchanged,
whatever their names.  No documents give no pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.credentials import mask_secrets
from cinelake.llm.languages import UNDETERMINED, fit_models, identify
from cinelake.llm.near_copies import without_near_copies
from cinelake.llm.packing import TOKENIZER_FILE, pack_documents
from cinelake.llm.perplexity import judge_documents
from cinelake.llm.texts import set_apart
from cinelake.session import new_run_folder

#: Share of its words that the main language of a document must explain.
MAIN_LANGUAGE = 0.4


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with enough words, little repetition and a usual perplexity."""
    rows, columns = set_apart(docs, "lang", "text")
    return judge_documents(rows).filter("quality.kept").select(columns)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a main language; ``lang`` is filled where it was null."""
    rows, columns = set_apart(docs, "lang", "text")
    found = rows.withColumn("identified", identify(*fit_models(docs)))
    main = (F.col("identified.lang_pred") != UNDETERMINED) & (F.col("identified.score") >= MAIN_LANGUAGE)
    # Without any labelled document there is nothing to judge by, and all stay.
    learned = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).isEmpty()
    kept = found if learned else found.filter(main).withColumn("lang", F.coalesce("lang", "identified.lang_pred"))
    return kept.select(columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return without_near_copies(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the folder; returns the packed pieces."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
