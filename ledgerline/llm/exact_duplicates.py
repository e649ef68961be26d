"""Exact duplicates by a tree merge of sorted digest runs.

Every scan partition starts as one run of distinct text digests. Runs then
meet in rounds, ``fan_in`` at a time, until one run is left; at each merge
the smallest document id of a digest is kept, and the merge fails loudly if
equal digests come from texts of different length. No task ever holds a
group of copies: within a round a digest has at most ``fan_in`` rows.
On the way back the verdict goes to a digest's runs first and from there to
the documents, so that copies spread over as many keys as there are runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.documents import checkpointed, id_key, pick_rows, read_documents

#: White space that is not already one plain space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """Every run of white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def digest_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, size, run) of every row, written to the shared folder."""
    text = normalised(F.col("text"))
    return checkpointed(
        docs.select(
            "doc_id",
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("size"),
            F.spark_partition_id().alias("run"),
        )
    )


def _merge(runs: DataFrame) -> DataFrame:
    """One row per run and digest: the first document, the number of rows, the text's size."""
    merged = runs.groupBy("run", "digest").agg(
        F.min("first").alias("first"),
        F.sum("rows").alias("rows"),
        F.min("size").alias("size"),
        F.max("size").alias("largest"),
    )
    verified = F.when(F.col("size") == F.col("largest"), F.col("first")).otherwise(
        F.raise_error(F.lit("equal digests of texts of different length"))
    )
    return merged.select("run", "digest", verified.alias("first"), "rows", "size")


def merge_runs(leaves: DataFrame, fan_in: int = 16) -> DataFrame:
    """One row per digest from ``leaves``, which holds the merged rows of each first run."""
    last = leaves.agg(F.max("run")).first()[0] or 0
    merged = leaves
    while last:
        last //= fan_in
        met = merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        merged = _merge(met.repartition("run", "digest").sortWithinPartitions("run", "digest"))
    return merged


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical once each run of white space is one
    space; a null text counts as empty. Of equal texts the row with the
    smallest doc_id stays; of rows that repeat that id, one stays. A null id
    is the smallest only where the whole group has no other.
    """
    rows = digest_runs(docs)
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "run").alias("first")
    leaves = checkpointed(_merge(rows.select("run", "digest", first, F.lit(1).cast("long").alias("rows"), "size")))
    verdicts = leaves.select("run", "digest").join(
        merge_runs(leaves).select("digest", "first", F.col("rows").alias("group_size")), "digest"
    )
    own = rows.groupBy("run", "digest", "doc_id").agg(F.count(F.lit(1)).alias("rows"))
    decided = checkpointed(own).join(checkpointed(verdicts), ["run", "digest"])
    stays = (
        F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("run") == F.col("first.run")) & (F.col("nth") == 1)
    )
    return decided.withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        stays.alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns."""
    kept = find_exact_duplicates(docs).where("kept").select(id_key(F.col("doc_id")).alias("_id"), F.col("text_sha256").alias("_digest"))
    return pick_rows(docs, kept, _id=id_key(F.col("doc_id")), _digest=F.sha2(normalised(F.col("text")), 256))


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return find_exact_duplicates(read_documents(spark, folder))
