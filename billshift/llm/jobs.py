"""Ready-made jobs over a folder of tables: ``(spark, source) -> DataFrame``.

``source`` holds one ``<table>.parquet`` dataset per table.  Tokenizer files
are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.llm.backtracking import encode_and_decode_bytes
from billshift.llm.collocations import mine_phrases
from billshift.llm.common import read_documents, saved
from billshift.llm.encoding import read_definition
from billshift.llm.exact import mark_copies
from billshift.llm.fragments import encode_and_decode
from billshift.llm.language_model import score_texts
from billshift.llm.near import near_duplicates
from billshift.llm.packing import pack, token_pieces
from billshift.llm.pii import BASE_KINDS, find_personal_data
from billshift.llm.quality import GOOD_FROM, score_quality, train_quality
from billshift.llm.sketches import compare_with_edits
from billshift.llm.token_files import read_token_files, write_token_files
from billshift.llm.toxicity import TOXIC_FROM, score_toxicity, train_toxicity


def tokenizer(name: str) -> str:
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encoded_fragments(spark: SparkSession, source: str) -> DataFrame:
    """Digests of each document's word-end BPE ids and of the text decoded from them."""
    done = encode_and_decode(read_documents(spark, source), tokenizer("word_bpe_49k.json"))
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes decoded from them."""
    done = encode_and_decode_bytes(read_documents(spark, source), tokenizer("byte_bpe_50k.tiktoken"))
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """For each document the one that stays of all with an equal text."""
    found = mark_copies(read_documents(spark, source).select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Spans of personal data per document, as counts, a digest and text."""
    found = find_personal_data(read_documents(spark, source))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of each document; a fifth of the ids, chosen by checksum, is held out from training."""
    docs = read_documents(spark, source).select("doc_id", "text")
    labels = spark.read.parquet(f"{source.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.col("sentences").alias("offending"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Quality of each document; a fifth of the ids, chosen by checksum, is held out from the labels learned from."""
    docs = read_documents(spark, source)
    labels = spark.read.parquet(f"{source.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    good = F.col("score") >= GOOD_FROM
    return score_quality(docs, train_quality(docs, labels.where(~held_out))).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        good.cast("int").alias("predicted"),
        good.alias("kept"),
        "text_score",
        "page_score",
    )


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """The place of each token piece of the documents in sequences of 2048 tokens."""
    pieces = token_pieces(read_documents(spark, source), tokenizer("byte_bpe_50k.json"))
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    packed = pack(saved(pieces, "pieces"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_files(spark: SparkSession, source: str) -> DataFrame:
    """Write the documents' token ids to files, and describe each document as read back from them."""
    blocks, codes = write_token_files(read_documents(spark, source), tokenizer("byte_bpe_50k.json"))
    return read_token_files(blocks, codes).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(read_documents(spark, source))


def fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints of each document and an edited version, with their likeness."""
    return compare_with_edits(read_documents(spark, source))


def language_scores(spark: SparkSession, source: str) -> DataFrame:
    """Log probability of each document; a seventh of the ids, chosen by checksum, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_documents(spark, source), held_out)


def phrases(spark: SparkSession, source: str) -> DataFrame:
    """Each language's 2000 phrases whose words stand together most exclusively."""
    return mine_phrases(read_documents(spark, source))
