"""Groups spelling variants: words one letter apart, each led to the most frequent form.

Near words are found in an index of variable-length grams. A gram that too many
words hold is extended letter by letter until few hold it or it is four letters
long; the dictionary of frequent grams that steers this is pruned to a fixed
size. Each word is decomposed into one gram per starting point, and its place
is counted from the word's start or end.

One changed letter affects only the grams that cover it. Of two grams that don't
overlap it affects one at most, so a word needs to look up just two lists: those of
its rarest two grams apart, the first by its distance from the start, the second
by its distance from the end. Every word one letter away is in one of them. What
the lists hold is then verified by edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.documents import checkpointed
from ledgerline.sources.storage import stored

_RUN = re.compile(rb"(?:[a-z]++|\xc3[\x80-\xbf])++")  # a-z and U+00C0 to U+00FF in UTF-8
_SHORTEST, _LONGEST = 2, 4
#: A gram is extended if it has more than this share of all starting points, and
#: more than _SHORT_LIST: at most 1 / share grams of one length can be frequent.
_SHARE = 1 / (1 << 16)
_SHORT_LIST = 32
#: Different entries that a task counts before it hands them on.
_COUNTED = 1 << 19
#: With shorter words two grams apart may not exist.
SHORTEST_WORD = 5


def _counts(counter: Counter, decode: bool, names: list[str]) -> pa.RecordBatch:
    keys = [k.decode() for k in counter] if decode else list(counter)
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(counter.values(), pa.int64())], names)


def count_words(docs: DataFrame, least_letters: int = SHORTEST_WORD, least_count: int = 3) -> DataFrame:
    """(word, n): runs of the letters A-Z, a-z and U+00C0 to U+00FF in the whole texts,
    with A-Z lower-cased, that are long and frequent enough. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(_RUN.findall(text.as_buffer().to_pybytes().lower()) if text.is_valid else ())
                if len(found) > _COUNTED:
                    yield _counts(found, True, ["word", "n"])
                    found.clear()
        yield _counts(found, True, ["word", "n"])

    words = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return (
        words.where(F.length("word") >= least_letters)
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    )


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that so many words hold that they are extended, with their counts.
    At most 65,536 of each length, however many words there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                framed = f"^{word}$"
                for size in range(_SHORTEST, _LONGEST + 1):
                    found.update(framed[i : i + size] for i in range(len(framed) - size + 1))
            if len(found) > _COUNTED:
                yield _counts(found, False, ["gram", "n"])
                found.clear()
        yield _counts(found, False, ["gram", "n"])

    starts = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    grams = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return dict(map(tuple, grams.where(F.col("n") > max(_SHORT_LIST, starts * _SHARE)).collect()))


def decompose(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """(start, gram) for each starting point of the word between its marks ``^`` and ``$``."""
    framed = f"^{word}$"
    grams = []
    for start in range(len(framed) - _SHORTEST + 1):
        end = start + _SHORTEST
        while end < len(framed) and end - start < _LONGEST and framed[start:end] in frequent:
            end += 1
        grams.append((start, framed[start:end]))
    return grams


def _place(side: str, place: int, length: int, gram: str) -> int:
    return xxhash.xxh64_intdigest(f"{side}{place},{length},{gram}") - (1 << 63)


def index_entries(word: str, frequent: dict[str, int]) -> list[int]:
    """The lists that hold the word: by distance from the start for grams in its first
    half, by distance from the end for those in its second."""
    length = len(word)
    half = (length + 3) // 2
    grams = decompose(word, frequent)
    return [_place("<", s, length, g) for s, g in grams if s <= half] + [
        _place(">", length + 2 - s, length, g) for s, g in grams if length + 2 - s <= half
    ]


def lookups(word: str, frequent: dict[str, int]) -> list[int]:
    """The lists that hold every word one letter away: two grams for each of the three lengths."""
    length = len(word)
    half = (length + 2) // 2
    grams = decompose(word, frequent)
    heads = [(frequent.get(g, 0), s + len(g), s, g) for s, g in grams if s <= half]
    tails = [(frequent.get(g, 0), s, g) for s, g in grams if length + 2 - s <= half]
    _, _, head, tail = min(
        (a[0] + b[0], a[2], a, b) for a in heads for b in tails if a[1] <= b[1]
    )
    return [
        _place(*place, size, gram)
        for size in (length - 1, length, length + 1)
        for place, gram in ((("<", head[2]), head[3]), ((">", length + 2 - tail[1]), tail[2]))
    ]


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of different words of ``words`` (word, n; each
    once, of at least five letters) that one inserted, deleted or replaced letter tells apart."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))  # of bounded size

    def keyed(places):
        def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = [places(word, frequent.value) for word in batch.column("word").to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))], [*batch.schema.names, "places"])

        return convert

    held = words.mapInArrow(keyed(index_entries), "word string, n long, places array<long>")
    asked = words.select("word").mapInArrow(keyed(lookups), "word string, places array<long>")
    held = held.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode("places").alias("place"))
    asked = asked.select("word", F.explode("places").alias("place"))
    return (
        asked.join(held, "place")
        .where(F.levenshtein("word", "near", 1) == 1)
        .select("word", "near", "near_n").distinct()
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each word with a form: the last of its forms. Each step doubles
    the distance covered; forms grow more frequent, so there is no way back."""
    steps = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = checkpointed(steps.join(further, "root", "left").select("word", "root", "further"))
        steps = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.where("further is not null").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per word of the texts with at least five letters and ``least_count``
    occurrences: word, form, root, n, n_near, form_n.

    Its form is the most frequent word one letter away (of equals, the first in code-point
    order), if that is at least ``ratio`` times as frequent, else null; its root is the last
    form reached from form to form, or the word itself. Null and empty texts have no words,
    repeated rows count again, and only the column text is read. No words give no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in a circle")
    words = stored(count_words(docs, SHORTEST_WORD, least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    chosen = F.col("n") * ratio <= -F.col("best.rank")
    found = stored(
        words.join(near, "word", "left").select(
            "word", "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(chosen, F.col("best.form")).alias("form"),
            F.when(chosen, -F.col("best.rank")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
