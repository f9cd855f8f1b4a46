"""From raw documents to packed training sequences.

Toxic documents go, then those without a language; one document of each near-duplicate
group stays; personal data gets pseudonyms; what is left is packed.  Every stage reads the
table its predecessor wrote, so a failed run can be taken up where it stopped.

Rows are judged one by one unless a stage says otherwise: repeated rows fare alike, and null and empty texts pass until the
language stage, which drops them.  Empty tables give empty tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.llm import language, near_duplicates, packing, pseudonyms, tables, toxicity
from shelfwise.session import new_run_dir
from shelfwise.sources.stored import read_stored

#: A document is rejected when it scores at least this much.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic; the lexicon is learned from the labelled ones.  Null and empty texts stay."""
    labels = tables.read(spark, sf_dir, "labels").where(tables.fold("doc_id", 5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, labels))
    return scored.where(F.col("toxicity") < TOXIC).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language, which ``lang`` names from here on; null, empty and other texts without a letter go."""
    model = language.learn_languages(docs.where(tables.fold("doc_id", 4) != 2))
    if not model.languages:  # no document names its language: nothing can be told apart
        return docs
    found = language.identify_languages(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group, and one of rows that repeat both id and text."""
    return near_duplicates.keep_one_of_each(docs).select(docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data.  A null text stays null."""
    replaced = pseudonyms.replace_private_data(docs, pseudonyms.session_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their place in training sequences; an empty text is its end mark alone."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", replace_private_data),
    ("packing", pack),
]


FINISHED = StructType([StructField("stage", StringType()), StructField("path", StringType())])


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the last one's table.

    Each result is stored below ``folder``, by default a new one in the shared work folder.  A run that names the folder of an earlier one
    takes up where that stopped.  Set ``spark.shelfwise.pseudonymKey`` for pseudonyms to be the same in both.
    """
    folder = (folder or new_run_dir(spark, "corpus")).rstrip("/")
    log = read_stored(spark, f"{folder}/finished", FINISHED)
    finished = {} if log is None else {r["stage"]: r["path"] for r in log.collect()}
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in finished:
            # A stage that was stopped may have left files, so every attempt has a folder of its own.
            finished[name] = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(finished[name])
            spark.createDataFrame([(name, finished[name])], FINISHED).coalesce(1).write.mode("append").parquet(f"{folder}/finished")
        docs = spark.read.parquet(finished[name])
    return docs
