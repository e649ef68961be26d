"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text starts as single characters. An agenda holds every adjacent pair that
the vocabulary can merge, best score first and leftmost on a tie; taking a
pair off merges it and puts its new neighbours on, until nothing is left to
merge. Characters outside the vocabulary become byte pieces.

No piece holds a blank after another character, or a letter next to one that is
none, so merges never cross those borders and a worker works out each distinct
part of a text once. The new parts of each Arrow batch are also encoded and
decoded by the sentencepiece library, and a difference stops the job.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.documents import field, read_documents

BLANK = "▁"
#: A letter as far as pieces go: the square sign occurs with a full stop.
_LETTER = r"[^\W\d_²]"
#: A line break, or letters or other characters with the blanks before them.
_PARTS = re.compile(rf"\n|{BLANK}*{_LETTER}+|{BLANK}*(?:(?!{_LETTER})[^{BLANK}\n])+|{BLANK}+")
#: Words that a worker remembers before it starts a new generation.
_REMEMBERED = 100_000
#: Characters up to which a word's agenda is a plain list.
_SHORT = 40
_LOADED: dict[str, PieceTokenizer] = {}


class PieceTokenizer:
    """Encoder and decoder of one sentencepiece BPE model, given as the model file's bytes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.vocab_size()
        self.end_id = lib.eos_id()
        self.pieces = [lib.id_to_piece(i) for i in range(size)]
        self._bytes = {i: int(self.pieces[i][3:5], 16) for i in range(size) if lib.is_byte(i)}
        self._byte_id = {value: i for i, value in self._bytes.items()}
        #: What a piece stands for; nothing for a control piece.
        self._texts = ["" if lib.is_control(i) else p.replace(BLANK, " ") for i, p in enumerate(self.pieces)]
        merged = [
            i for i in range(size) if i not in self._bytes and not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))
        ]
        self._ids = {self.pieces[i]: i for i in merged}
        #: Rank of each piece by falling score: what the agenda sorts by.
        self._rank = {self.pieces[i]: r for r, i in enumerate(sorted(merged, key=lambda i: -lib.get_score(i)))}
        if any(len(_PARTS.findall(p)) > 1 for p in self._ids):
            raise ValueError("a piece of this vocabulary reaches over the border of a word")
        #: Per word its ids as text and what they decode to; the generation before it.
        self._known: dict[str, tuple[str, str]] = {}
        self._older: dict[str, tuple[str, str]] = {}

    def _merge(self, part: str) -> list[str]:
        """The pieces of one word, by the agenda of adjacent pairs."""
        return self._merge_short(part) if len(part) <= _SHORT else self._merge_long(part)

    def _merge_short(self, part: str) -> list[str]:
        """The agenda as a list in text order: for a few pairs its minimum is found fastest so."""
        rank, none = self._rank.get, len(self._rank)
        symbols = list(part)
        agenda = [rank(a + b, none) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < none:
            i = agenda.index(best)
            symbols[i] = pair = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank(pair + symbols[i + 1], none)
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + pair, none)
        return symbols

    def _merge_long(self, part: str) -> list[str]:
        """The agenda as a heap: time stays near the length of the word whatever that is."""
        rank = self._rank
        symbols = list(part)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = map(str.__add__, symbols, symbols[1:])
        agenda = [(rank[pair], i, pair) for i, pair in enumerate(pairs) if pair in rank]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if j >= n or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                longer = pair + symbols[k]
                if longer in rank:
                    heapq.heappush(agenda, (rank[longer], i, longer))
            h = before[i]
            if h >= 0:
                longer = symbols[h] + pair
                if longer in rank:
                    heapq.heappush(agenda, (rank[longer], h, longer))
        return [s for s in symbols if s]

    def _part_ids(self, part: str) -> list[int]:
        ids: list[int] = []
        for piece in self._merge(part):
            known = self._ids.get(piece)
            if known is None:
                ids += [self._byte_id[b] for b in piece.encode("utf-8")]
            else:
                ids.append(known)
        return ids

    @staticmethod
    def _parts(text: str) -> list[str]:
        return _PARTS.findall((BLANK + text).replace(" ", BLANK)) if text else []

    def encode(self, text: str) -> list[int]:
        """The ids of ``text`` and the end id."""
        return [i for part in self._parts(text) for i in self._part_ids(part)] + [self.end_id]

    def _spell(self, ids: list[int]) -> str:
        """The text behind ``ids``, with the blank that precedes every text."""
        if self._bytes.keys().isdisjoint(ids):
            return "".join([self._texts[i] for i in ids])
        spelled = b"".join(
            bytes([self._bytes[i]]) if i in self._bytes else self._texts[i].encode("utf-8") for i in ids
        )
        return spelled.decode("utf-8", "replace")

    def decode(self, ids: list[int]) -> str:
        return self._spell(ids).removeprefix(" ")

    def _learn(self, parts: list[str]) -> None:
        """Works out new words and compares them with the library, all in one text of a word a line."""
        line_break, ids = self._part_ids("\n"), []
        for part in parts:
            own = self._part_ids(part)
            self._known[part] = (" ".join(map(str, own)), self._spell(own))
            ids += line_break + own
        text = "\n" + "\n".join(parts)
        if self.library.encode(text) != self._part_ids(BLANK) + ids:
            raise ValueError("the library encodes some of these words differently: " + text[:1000])
        if self.library.decode(ids) != self._spell(ids):
            raise ValueError("the library decodes some of these words differently: " + text[:1000])

    def digest_batch(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """For each text the number of its ids, and SHA-256 of the ids and of the decoded text."""
        split = [self._parts(text) for text in texts]
        self._recall(set().union(*split))
        found = []
        for parts in split:
            known = [self._known[p] for p in parts]
            ids = " ".join([*[k[0] for k in known], str(self.end_id)])
            decoded = "".join([k[1] for k in known]).removeprefix(" ")
            found.append((
                ids.count(" ") + 1,
                hashlib.sha256(ids.encode()).hexdigest(),
                hashlib.sha256(decoded.encode("utf-8", "surrogatepass")).hexdigest(),
            ))
        return found

    def _recall(self, wanted: set[str]) -> None:
        """Makes sure that all ``wanted`` words are known; the words of the last
        generation that are not wanted again are forgotten with it."""
        if len(self._known) > _REMEMBERED:
            self._older, self._known = self._known, {}
        missing = wanted.difference(self._known)
        for part in missing.intersection(self._older):
            self._known[part] = self._older[part]
        missing = [part for part in missing if part not in self._known]
        if missing:
            self._learn(missing)


def _tokenizer(model: bytes) -> PieceTokenizer:
    """The worker's tokenizer for a model, kept from one task to the next."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = PieceTokenizer(model)
    return _LOADED[key]


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file on any storage that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def token_digests(docs: DataFrame, model: bytes, rows: int = 200) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, ids_sha256, decoded_sha256.

    A null or empty text has the end id alone and decodes to the empty text.
    ``rows`` texts are worked on at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                found = tokenizer.digest_batch([t.as_py() or "" for t in batch.column("text")])
                counts, ids, decoded = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)], schema.names
                )

    schema = (
        T.StructType([field(docs, "doc_id")]).add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    )
    return docs.select("doc_id", F.col("text")).mapInArrow(encode, schema)


def run_piece_tokens(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token digests of every document; the model file defaults to the one in TOKENIZER_DIR."""
    path = model_path or f"file://{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return token_digests(read_documents(spark, folder), read_model(spark, path))
