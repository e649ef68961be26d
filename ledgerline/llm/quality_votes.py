"""Quality filtering by weak supervision.

Several rules look at each text and vote good or bad, or abstain. No rule is
trusted as it stands: expectation-maximisation over all documents estimates
how often each rule is right on good and on bad texts, and a document is kept
if the votes make it good with a probability of at least one half. Only the
number of documents per combination of votes is needed for that, which is a
bounded table whatever the size of the corpus.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.documents import checkpointed, field, read_documents

BAD, GOOD, ABSTAIN = 0, 1, 2
_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"
_PUNCTUATION = string.punctuation.encode()
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
#: First guesses: the share of good texts, how often a rule votes good on them and bad on the others.
_SHARE, _SPARES_GOOD, _CATCHES_BAD = 0.8, 0.95, 0.4
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(text: str) -> dict[str, int]:
    """What the rules need to know of a whole text; all zero if it is empty."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    frequent = Counter(words)
    seen, again, lines = set(), 0, 0
    for line in data.split(b"\n"):
        if line.strip():
            lines += 1
            again += line in seen
            seen.add(line)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, _SPACES)),
        "n_symbols": sum(map(text.count, _SYMBOLS)),
        "n_dup_lines": again,
        "n_repeat_words": repeated,
        "n_lines": lines,
        "n_upper": len(_UPPER.findall(text)),
        "n_punctuation": len(data) - len(data.translate(None, _PUNCTUATION)),
        "n_distinct": len(frequent),
        "n_most_frequent": max(frequent.values(), default=0),
    }


def _band(value: float, good: float, bad: float) -> int:
    """Good up to ``good``, bad from ``bad`` on, no vote between."""
    return GOOD if value <= good else BAD if value >= bad else ABSTAIN


#: Every rule gets the counts of a text with at least one word.
RULES = {
    "long enough": lambda c: _band(-c["n_words"], -80, -49),
    "usual word length": lambda c: _band(abs(c["word_chars"] / c["n_words"] - 6), 2.5, 5),
    "few symbols": lambda c: _band(c["n_symbols"] / c["n_words"], 0.02, 0.1),
    "little punctuation": lambda c: _band(c["n_punctuation"] / c["word_chars"], 0.06, 0.1),
    "no word prevails": lambda c: _band(c["n_most_frequent"] / c["n_words"], 0.15, 0.25),
    "few repeated lines": lambda c: _band(c["n_dup_lines"] / c["n_lines"], 0.1, 0.3),
    "few repeated phrases": lambda c: _band(c["n_repeat_words"] / c["n_words"], 0.1, 0.3),
    "few capitals": lambda c: _band(c["n_upper"] / c["word_chars"], 0.1, 0.3),
    "varied words": lambda c: _band(-c["n_distinct"] / c["n_words"] ** 0.9, -0.5, -0.25),
}


def votes(counts: dict[str, int]) -> int:
    """The votes of all rules as the digits of one number; all bad if there is no word."""
    number = 0
    for rule in RULES.values():
        number = number * 3 + (rule(counts) if counts["n_words"] else BAD)
    return number


def _digits(patterns: np.ndarray) -> np.ndarray:
    places = 3 ** np.arange(len(RULES) - 1, -1, -1)
    return patterns[:, None] // places % 3


def posterior_good(patterns: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Probability of a good text for each combination of votes, from how many documents have it.

    Expectation-maximisation with two classes. Each rule has its own accuracy on
    good and on bad texts; an abstention says nothing. The estimates start from,
    and are held with some weight to, what such rules are like: they seldom accuse
    a good text, and each catches only some kinds of bad ones.
    """
    given = _digits(patterns)
    good, bad = (given == GOOD).astype(float), (given == BAD).astype(float)
    share, right_good, right_bad = _SHARE, np.full(len(RULES), _SPARES_GOOD), np.full(len(RULES), _CATCHES_BAD)
    prior = 0.01 * documents.sum() + 1
    chance = np.zeros(len(patterns))
    for _ in range(200):
        odds = np.log(share / (1 - share)) + good @ np.log(right_good / (1 - right_bad)) + bad @ np.log((1 - right_good) / right_bad)
        new = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        done = np.abs(new - chance).max(initial=0) < 1e-9
        chance = new
        if done:
            break
        of_good, of_bad = chance * documents, (1 - chance) * documents
        share = (of_good.sum() + _SHARE * prior) / (documents.sum() + prior)
        right_good = (of_good @ good + _SPARES_GOOD * prior) / (of_good @ (good + bad) + prior)
        right_bad = (of_bad @ bad + _CATCHES_BAD * prior) / (of_bad @ (good + bad) + prior)
    return chance


def measure_quality(docs: DataFrame) -> DataFrame:
    """doc_id, the counts and the votes of every row of ``docs``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [text_counts(t.as_py() or "") for t in batch.column("text")]
            columns = [pa.array([c[name] for c in counts], pa.int64()) for name in _COUNTS]
            pattern = pa.array(map(votes, counts), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, pattern], schema.names)

    schema = T.StructType([field(docs, "doc_id"), *[T.StructField(c, T.LongType()) for c in _COUNTS]]).add("votes", "integer")
    return docs.select("doc_id", "text").mapInArrow(measure, schema)


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, the counts, base_failed, kept and the
    probability ``good``.

    A text fails the base rules with under 50 words, or if over half of its words
    lie in repeated three-word phrases; it is then dropped whatever the votes.
    A null text counts as empty and fails.
    """
    measured = checkpointed(measure_quality(docs))
    patterns = measured.groupBy("votes").count().toPandas()  # at most 3 to the number of rules
    patterns["good"] = posterior_good(patterns["votes"].to_numpy(), patterns["count"].to_numpy())
    verdicts = docs.sparkSession.createDataFrame(patterns[["votes", "good"]], "votes int, good double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.join(F.broadcast(verdicts), "votes").select(
        "doc_id", *_COUNTS, failed.alias("base_failed"), (~failed & (F.col("good") >= 0.5)).alias("kept"), "good"
    )


def run_quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_quality(read_documents(spark, folder))
