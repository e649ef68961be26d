"""The documents table and the rules that every text operator shares.

White space is U+0020 and U+0009 to U+000D; every other run of characters is
a word. On UTF-8 bytes this is exactly ``bytes.split()``, and ``bytes.lower()``
lower-cases A-Z alone, so the operators work on encoded text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import configure, shared_folder
from ledgerline.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(configure(spark), folder, "documents")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True where crc32 of the id's text modulo ``folds`` is ``fold``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there,
    so that a lost executor costs a reread and not the work behind it."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def with_row(docs: DataFrame, *columns: Column) -> DataFrame:
    """Whole rows as one struct ``row`` beside ``columns``, so that no input
    column can clash with what an operator adds."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *columns)


def id_key(doc_id: Column) -> Column:
    """The id as text that is never null, so that rows without an id can be joined."""
    return F.coalesce(F.concat(F.lit("="), doc_id.cast("string")), F.lit(""))


def pick_rows(docs: DataFrame, picked: DataFrame, **keys: Column) -> DataFrame:
    """The rows of ``docs`` whose ``keys`` occur in ``picked`` (columns of the same
    names, never null), one row per key, with the columns of ``docs``."""
    rows = with_row(docs, *[c.alias(name) for name, c in keys.items()])
    return without_row(rows.join(picked, list(keys), "left_semi").dropDuplicates(list(keys)))


def without_row(df: DataFrame) -> DataFrame:
    """The original columns of ``with_row``."""
    return df.select("row.*")


def field(docs: DataFrame, name: str, alias: str | None = None) -> T.StructField:
    """The schema entry of a column, nullable, under another name if given."""
    return T.StructField(alias or name, docs.schema[name].dataType, True)
