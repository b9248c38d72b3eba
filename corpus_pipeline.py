"""From raw documents to packed training windows.

``STAGES`` names the steps in order. Each takes (spark, docs, folder) and works
on the documents that the step before it kept; ``run`` applies all of them to the
stored documents, writing each step's result to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rentlens.llm import exact_dedup, packing, quality, simhash, substring_dedup
from rentlens.llm.common import stored, table
from rentlens.llm.queries import tokenizer_file


def _spare(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that no two rows share, in the order of ``doc_id``, and its name.

    It is the doc_id itself if every row has one of its own. Otherwise rows are
    numbered, those without an id last, and stored, so that their numbers stay.
    """
    key = _spare(docs, "row_key")
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn(key, F.col("doc_id")), key
    # the place parts rows that share an id, however many they are
    place = _spare(docs, "place")
    ordered = docs.withColumn(place, F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), place)
    return stored(ordered.select(*docs.columns, F.monotonically_increasing_id().alias(key)), "corpus-keys"), key


def _without(docs: DataFrame, key: str, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``gone``, and without the keys."""
    gone = gone.select(F.col("id").alias("gone_key"))
    return docs.join(gone, docs[key] == gone["gone_key"], "left_anti").drop(key)


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that trusted text makes improbable.

    Rows that share an id, or have none, are judged one by one."""
    docs, key = _keyed(docs)
    labels = table(spark, folder, "labels").join(docs.select("doc_id", key), "doc_id").select(key, "quality")
    scores = quality.quality_scores(docs, labels, id_col=key)
    return _without(docs, key, scores.where("NOT kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the smallest id.

    NULL and empty texts are equal. Of rows that also share the id one stays, and a row
    without an id only if all its copies have none."""
    docs, key = _keyed(docs)
    return _without(docs, key, exact_dedup.exact_duplicates(docs, id_col=key, keep="smallest").where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Texts without words form one group. Rows that share an id, or have none, are compared one by one."""
    docs, key = _keyed(docs)
    found = simhash.near_duplicates(docs, id_col=key, shingle=3, max_bits=3)
    return _without(docs, key, found.where("id != component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has. Documents that
    lose nothing keep their text as it is, NULL and empty ones too; those that lose everything go.

    Rows that share an id, or have none, count as documents of their own, the latter last."""
    columns = docs.columns
    docs, key = _keyed(docs)
    left = substring_dedup.remove_repeated_passages(docs, window=50, id_col=key).where("n_removed > 0")
    cut_key, cut = _spare(docs, "cut_key"), _spare(docs, "cut_text")
    left = left.select(F.col("id").alias(cut_key), F.col("kept_text").alias(cut))
    return (
        docs.join(left, docs[key] == left[cut_key], "left")
        .where(F.col(cut).isNull() | (F.col(cut) != ""))
        .withColumns({"text": F.coalesce(cut, "text"), "n_chars": F.coalesce(F.length(cut).cast("long"), "n_chars")})
        .select(*columns)
    )


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into windows of 2048 tokens, sources in proportion."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality", reject_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents stored in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
