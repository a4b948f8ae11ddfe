"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of stored
tables, and decides about whole documents or parts of their texts:

1. ``language``: documents without a recognisable language go; missing languages are filled in.
   Where no document has a language to learn from, all stay as they are.
2. ``near_copies``: of every group of near copies, the document with the smallest id stays.
3. ``repeated_passages``: passages of 200 bytes that occur elsewhere are cut out of the texts;
   documents of which only white space is left go.
4. ``secrets``: passwords, keys and the like are replaced by a mask.
5. ``packing``: the texts become token sequences of at most 1,024 ids, one row each, with the
   documents that each sequence's ids come from.

All but the last return the columns they were given. Null texts are empty documents, and an
empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import workspace
from cardflow.llm import batches, language, packing, repeats, reports, secret_scan, similar


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with another text and its number of characters."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = language.train(docs)
    if not model.languages:
        return docs
    found = language.language_of(F.col("text"), model)
    # The documents' own columns stay apart from the answer, whatever they are called.
    answered = docs.select(F.struct("*").alias("doc"), found.alias("language")).where(
        F.col("language") != language.UNKNOWN
    )
    return answered.select(*[
        F.coalesce("doc.lang", "language").alias("lang") if c == "lang" else F.col("doc")[c].alias(c)
        for c in docs.columns
    ])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows with a null id stay. Different texts of one id are judged apart; of equal ones, one stays."""
    named = docs.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        return _without_copies(docs, "doc_id")
    return _without_copies(_numbered(named), "_row").select(*docs.columns).unionByName(docs.where("doc_id is null"))


def _numbered(docs: DataFrame) -> DataFrame:
    """Every pair of id and text once, with a number ``_row`` that rises with the id."""
    single = docs.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"])
    # Sorted partitions are numbered in order.
    numbers = workspace.cut_lineage(
        single.select("doc_id", "_text").orderBy("doc_id", "_text").withColumn("_row", F.monotonically_increasing_id())
    )
    return workspace.cut_lineage(single.join(numbers, ["doc_id", "_text"]))


def _without_copies(docs: DataFrame, key: str) -> DataFrame:
    """The rows without near copies of a row with a smaller key; keys are unique or null."""
    # Whole texts are sent to Python workers.
    with batches.short(docs.sparkSession):
        groups = workspace.cut_lineage(similar.similar_groups(docs, doc_id=key).where("doc_id is not null"))
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias(key))
    if copies.count() <= similar.BROADCAST_IDS:
        copies = F.broadcast(copies)
    return docs.join(copies, key, "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    cleaned = repeats.cleaned(docs)
    return _with_text(cleaned, F.col("text")).where(F.col("text").isNull() | F.col("text").rlike(r"\S"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _with_text(docs, secret_scan.masked(F.col("text"), secret_scan.train(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    with batches.short(spark):
        return packing.sequences(reports.token_pieces(docs))


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each one's result is written before the next."""
    docs = reports.documents(spark, sf_dir)
    for name, stage in STAGES:
        folder = workspace.new_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
