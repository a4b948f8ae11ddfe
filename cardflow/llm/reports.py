"""The corpus operators applied to the stored tables, each with compact digests of its result.

Every function takes the session and a folder of Parquet tables and reads its whole table.
Digests (hashes of ids, texts or spans) let results be compared without moving them.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import workspace
from cardflow.llm import (
    alignment, batches, bpe, language, near_vectors, ngram_model, packing, repeated_words, repeats,
    secret_scan, similar, vector_codes,
)
from cardflow.sources import tables


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "documents")


def tokenizer_file(name: str) -> str:
    """A file in the folder of tokenizers that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of each document, from 0, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def token_pieces(docs: DataFrame) -> DataFrame:
    """The documents' token ids in pieces of at most 1,024."""
    return packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every stored document lies in the training sequences."""
    pieces = token_pieces(documents(spark, folder))
    return packing.pack(
        pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and spans of the known forms, and all spans."""
    docs = documents(spark, folder)
    found = secret_scan.find(docs, secret_scan.train(docs))

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", of("assign"), of("access"), of("hex"),
        F.sha2(written(known).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        of("random"),
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of each label: links, groups, and the one kept of each group."""
    found = near_vectors.near_duplicates(tables.load(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, folder)
    held_out = id_fold(F.col("doc_id"), 4) == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode(documents(spark, folder), ranks)
    return encoded.select(
        "doc_id", "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return similar.similar_groups(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that occur elsewhere."""
    return repeats.without_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a word model of four fifths of them."""
    docs = documents(spark, folder).withColumn("learn", id_fold(F.col("doc_id"), 5) != 1)
    return ngram_model.score(docs.select("doc_id", "text", "learn"), "learn").select(
        "doc_id", (~F.col("learned_from")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score",
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual its links are."""
    found = alignment.aligned(
        documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
    digests = found.select(
        "doc_id", "n_a", "n_b",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links",
    )
    # A document's links take twice the room of its text.
    with batches.short(spark):
        # Written once, since the links are read for the counts and for each document's sums.
        digests = workspace.written(digests, "aligned")
        weighed = alignment.with_link_counts(digests, alignment.link_counts(digests)).select(
            "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
        )
        return workspace.written(weighed, "weighed")


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as eight bytes, with the error of the code and of its whole label."""
    whole = vector_codes.whole_vectors(tables.load(spark, folder, "embeddings"))
    books = vector_codes.learn(whole)
    return vector_codes.with_label_error(vector_codes.encode(whole, books)).select(
        "vec_id", vector_codes.hexadecimal(F.col("codes")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(books.written().encode()).hexdigest()).alias("codebooks_sha256"),
    )


def repeated_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that occur elsewhere."""
    return repeated_words.without_repeats(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
