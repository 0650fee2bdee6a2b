"""A documents table made ready for training: harmful, repeated and personal text out, the rest packed.

Each stage takes ``(spark, docs, source)`` and returns a DataFrame; all but the
last return the columns of ``docs``.  ``source`` is the folder of the tables, of
which ``labels`` serves to train the toxicity stage.  Nulls, empty texts and
empty tables pass through every stage as its operator describes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.llm.common import read_documents, saved
from billshift.llm.encoding import read_definition
from billshift.llm.exact import mark_copies
from billshift.llm.near import near_duplicates
from billshift.llm.packing import pack, token_pieces
from billshift.llm.pii import mask_personal_data
from billshift.llm.toxicity import is_toxic, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that don't score as toxic."""
    labels = spark.read.parquet(f"{source.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity(docs.select("doc_id", "text"), labels)
    return docs.where(~is_toxic("text", model))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return mark_copies(rows).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id.

    Rows are numbered in the order of their ids, as different texts may share an id.
    """
    rows = docs.select(F.struct("*").alias("row")).sort("row.doc_id", F.xxhash64("row.text"))
    number = F.when(F.col("row.doc_id").isNotNull(), F.monotonically_increasing_id())
    rows = saved(rows.select("row", number.alias("number")), "numbered")
    found = near_duplicates(rows.select("number", "row.text"), "number")
    dropped = saved(found.where("NOT kept").select(F.col("doc_id").alias("number")), "near-copies")
    return rows.join(dropped, "number", "left_anti").select("row.*")


def mask_personal(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, with personal data masked."""
    masked = mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Every token piece, with its ids and its place in sequences of 2048 tokens.

    ``ids`` are little-endian unsigned 32-bit numbers.
    """
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = token_pieces(docs, definition).withColumn("ids_crc32", F.crc32("ids"))
    return pack(saved(pieces, "pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply the stages to the documents under ``source``, each to what the one before has written."""
    docs = read_documents(spark, source)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
