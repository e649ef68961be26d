"""Language identification by multilingual mixture inference.

Each language has a distribution over hashed letter trigrams, counted over
all labelled training documents. A text is modelled as a mixture of
languages: expectation-maximisation estimates the proportions, and a further
language joins the set only if the likelihood it adds exceeds a penalty.
The model has one fixed-size table per language whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.documents import in_fold, read_documents, with_row, without_row

UNDETERMINED = "und"
_BUCKETS = 1 << 16
_SMOOTHING = 0.5
#: Nats that a further language must add to the likelihood, per logarithm of the trigram count.
_PENALTY = 3.0
_LETTERS: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For every code point whether it is a letter; built once per worker."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def trigram_buckets(text: str) -> np.ndarray:
    """Bucket of each letter trigram of the lower-cased text; runs of anything
    but letters count as one blank. Empty if the text has no letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    start = np.concatenate(([False], letter[:-1]))
    codes = np.where(letter, codes, 32)[letter | start].astype(np.uint64)
    codes = np.concatenate(([32], codes, [32])).astype(np.uint64)
    mixed = (codes[:-2] << np.uint64(42)) ^ (codes[1:-1] << np.uint64(21)) ^ codes[2:]
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language of one partition: one fixed-size array per language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            found = np.bincount(trigram_buckets(text.as_py()), minlength=_BUCKETS)
            if lang in counts:
                counts[lang] += found
            else:
                counts[lang] = found
    for lang, found in counts.items():
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(found[used])],
            ["lang", "bucket", "n"],
        )


class LanguageModel:
    """Trigram probabilities per language."""

    def __init__(self, languages: list[str], probabilities: np.ndarray):
        self.languages = languages
        self.probabilities = probabilities

    def mixture(self, text: str) -> dict[str, float]:
        """Proportions of the languages found in ``text``; empty if it has no letter."""
        buckets = trigram_buckets(text)
        if not len(buckets) or not self.languages:
            return {}
        counts = np.bincount(buckets)
        used = np.flatnonzero(counts)
        n, table = counts[used].astype(np.float64), self.probabilities[:, used]
        total = n.sum()
        penalty = _PENALTY * np.log(total + 1)
        chosen = [int(np.argmax(np.log(table) @ n))]
        shares = np.ones(1)
        mixed = table[chosen[0]]
        while len(chosen) < len(self.languages):
            # The likelihood is concave: what a language can add is at most total * (slope - 1).
            slope = table @ (n / mixed) / total
            slope[chosen] = 0
            best = int(np.argmax(slope))
            if total * (slope[best] - 1) <= penalty:
                break
            trial, wider = _fit(table[[*chosen, best]], n, np.append(shares * 0.8, 0.2))
            if np.log(wider / mixed) @ n <= penalty:
                break
            chosen, shares, mixed = [*chosen, best], trial, wider
        return {self.languages[i]: float(s) for i, s in zip(chosen, shares)}

    def predict(self, text: str) -> tuple[str, float]:
        """The language with the largest share (the first by name on a tie) and that share."""
        found = self.mixture(text)
        if not found:
            return UNDETERMINED, 0.0
        lang = min(found, key=lambda x: (-found[x], x))
        return lang, min(1.0, found[lang])


def _fit(table: np.ndarray, n: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of mixture shares: the shares and the mixed probabilities."""
    total = n.sum()
    for _ in range(100):
        new = shares * (table @ (n / (shares @ table))) / total
        done = np.abs(new - shares).max() < 1e-4
        shares = new
        if done:
            break
    return shares, shares @ table


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learns from every row of ``labelled`` (text, lang); rows with a null are passed over.

    The driver receives at most 65,536 counts per language.
    """
    rows = (
        labelled.select("text", "lang").where("text is not null and lang is not null")
        .mapInArrow(_count_trigrams, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), _BUCKETS), _SMOOTHING)
    counts[np.searchsorted(languages, rows["lang"]) if languages else [], rows["bucket"]] += rows["n"]
    return LanguageModel(languages, counts / counts.sum(axis=1, keepdims=True))


def identify_languages(docs: DataFrame, model: LanguageModel, *keep: Column) -> DataFrame:
    """One row per row of ``docs``: the ``keep`` columns, ``lang_pred`` and ``score``.

    A null text, or one without letters, gives ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size per language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py() or "") for text in batch.column("_text")]
            columns = [batch.column(c) for c in names]
            columns += [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "lang_pred", "score"])

    kept = docs.select(*keep)
    names = kept.columns
    schema = kept.schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(predict, schema)


def _training_part(docs: DataFrame) -> DataFrame:
    return docs.where(~in_fold(F.col("doc_id"), 4, 2))


def keep_identified(docs: DataFrame, least_share: float = 0.5) -> DataFrame:
    """The documents whose main language is known and holds ``least_share`` of the text,
    with their own columns. The model learns from the labelled training fold of ``docs``."""
    model = train_language_model(_training_part(docs))
    rows = with_row(docs, F.col("text"))
    found = identify_languages(rows, model, F.col("row"))
    return without_row(found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_share)))


def run_language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; the model never sees the held-out fold."""
    docs = read_documents(spark, folder)
    model = train_language_model(_training_part(docs))
    held_out = in_fold(F.col("doc_id"), 4, 2).alias("held_out")
    return identify_languages(docs, model, F.col("doc_id"), held_out)
