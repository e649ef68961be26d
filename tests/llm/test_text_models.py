import math
import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import backoff_scores, language_mixture, piece_tokens, quality_votes

from .texts import ODD, prose

#: Invented languages: each its own letters.
LETTERS = {"xa": "abcdefg", "xb": "hijklmn", "xc": "aehloqr"}


def test_languages_are_told_apart_and_mixtures_measured(docs):
    rows = [(i, prose(i, 60, LETTERS[lang]), lang) for i, lang in enumerate(list(LETTERS) * 12)]
    model = language_mixture.train_language_model(docs([*rows, (99, None, "xa"), (98, "abc", None)]))
    assert model.languages == sorted(LETTERS)
    for lang, letters in LETTERS.items():
        assert model.predict(prose(500, 40, letters))[0] == lang
    shares = model.mixture(prose(600, 300, LETTERS["xa"]) + " " + prose(601, 100, LETTERS["xb"]))
    assert set(shares) == {"xa", "xb"} and abs(shares["xa"] - 0.75) < 0.05
    found = language_mixture.identify_languages(docs([*ODD, (50, "123 !?")]), model, F.col("doc_id")).collect()
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id in (1, 2, 3, 50)} == dict.fromkeys((1, 2, 3, 50), "und")
    assert all(0 <= r.score <= 1 for r in found)


def test_identified_documents_keep_their_columns(docs):
    rows = [(i, prose(i, 60, LETTERS["xa"]), "xa") for i in range(9)]
    frame = docs([*rows, (10, "123"), (11, None)], ", lang_pred string, row int")
    kept = language_mixture.keep_identified(frame)
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == list(range(9))
    assert language_mixture.keep_identified(docs([])).count() == 0


def model_bytes():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_equal_the_library_and_come_back():
    tokenizer = piece_tokens.PieceTokenizer(model_bytes())
    rng = random.Random(3)
    texts = [t or "" for _, t in ODD] + ["  a  b\n\nc\td", "</s><s> <0x41>", "x²." * 3, " " * 50, "\n", "end "]
    texts += ["".join(rng.choices("abe  \n.,²é▁日ththe", k=rng.randint(1, 200))) for _ in range(300)]
    for text in texts:
        ids = tokenizer.encode(text)
        assert ids == tokenizer.library.encode(text, add_eos=True)
        assert tokenizer.decode(ids) == tokenizer.library.decode(ids)
    assert [n for n, *_ in tokenizer.digest_batch(texts)] == [len(tokenizer.encode(t)) for t in texts]


def test_short_and_long_agendas_agree():
    tokenizer, rng = piece_tokens.PieceTokenizer(model_bytes()), random.Random(4)
    for _ in range(500):
        word = "".join(rng.choices("▁aaabbethionrs", k=rng.randint(1, 60)))
        assert tokenizer._merge_short(word) == tokenizer._merge_long(word)


@pytest.mark.parametrize("block_words, bucket_keys", [(1 << 20, 1 << 21), (50, 100)])
def test_backoff_probabilities(docs, monkeypatch, block_words, bucket_keys):
    monkeypatch.setattr(backoff_scores, "_BLOCK_WORDS", block_words)
    monkeypatch.setattr(backoff_scores, "_BUCKET_KEYS", bucket_keys)
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["a", "b", "C", "dd", "e", "f"], [9, 5, 3, 2, 1, 1], k=rng.randint(0, 30))) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate([*texts, None, "a zz b", "zz zz"])]
    frame = docs(rows).withColumn("held_out", F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False)) | (F.col("doc_id") > 40))
    found = {r.doc_id: r for r in backoff_scores.score_texts(frame.select("doc_id", "held_out", "text")).collect()}

    tokens = {i: ["^", *(t or "").lower().split(), ""] for i, t in rows}
    learnt = [tokens[i] for i in tokens if not (i % 5 == 2 or i > 40)]
    counts = [Counter(tuple(t[i : i + n]) for t in learnt for i in range(n == 1, len(t) - n + 1)) for n in (1, 2, 3)]
    factors = [backoff_scores.discounts(np.bincount([min(c, 7) for c in level.values()], minlength=8)) for level in counts]
    words, total = [w for w, in counts[0]], sum(counts[0].values())
    before = counts[0] + counts[1] + Counter({("^",): len(learnt)})

    def discounted(gram):
        c = counts[len(gram) - 1][gram]
        return c * (factors[len(gram) - 1][c] if c <= 5 else 1) / ((before[gram[:-1]] if gram[:-1] else total) + 1)

    unknown = 1 - sum(discounted((w,)) for w in words)

    @cache
    def probability(context, word):
        gram = (*context, word)
        if counts[len(context)][gram]:
            return discounted(gram)
        if not context:
            return unknown
        if not before[context]:
            return probability(context[1:], word)
        seen = [w for w in words if counts[len(context)][*context, w]]
        left = 1 - sum(discounted((*context, w)) for w in seen)
        return left / (1 - sum(probability(context[1:], w) for w in seen)) * probability(context[1:], word)

    for context in before:
        if "" not in context:
            assert abs(sum(probability(context, w) for w in [*words, "unknown"]) - 1) < 1e-9
    for i, t in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t) - 1, sum(w in words for w in t[1:]), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[0][w,] + 1) / (total + len(words) + 1)) for w in t[1:]), rel_tol=1e-9)
        exact = sum(math.log10(probability(tuple(t[max(0, n - 2) : n]), t[n])) for n in range(1, len(t)))
        assert math.isclose(r.score, exact, rel_tol=1e-9)


def test_backoff_weights_are_answered_in_parts(spark, monkeypatch):
    """All questions for weights together take as much disk as the stored scores: they are not shuffled at once."""
    monkeypatch.setattr(backoff_scores, "_BLOCK_WORDS", 200)
    monkeypatch.setattr(backoff_scores, "_BUCKET_KEYS", 100)
    answered, store = [], backoff_scores.stored

    def stored(frame):
        table = store(frame)
        if frame.columns == ["block", "texts", "weights"]:
            answered.append(table.count())
        return table

    monkeypatch.setattr(backoff_scores, "stored", stored)
    text = "array_join(transform(sequence(1, 60), i -> 'w' || pmod(hash(id % 5, i), 40)), ' ') as text"
    frame = spark.range(0, 16, 1, 4).selectExpr("id as doc_id", "id % 3 = 0 as held_out", text)
    assert backoff_scores.score_texts(frame).count() == 16
    assert sum(answered) and max(answered) <= sum(answered) / 2


def test_irregular_counts_still_have_good_turing_discounts():
    """More items occur five times than the counts around it suggest, as in a corpus with copies."""
    factors = backoff_scores.discounts(np.array([0, 1579638, 246704, 51653, 21705, 18939, 7580, 35799]))
    assert factors[0] == 1 and 0 < factors[1] < 0.3 and factors[5] < 1 and (np.diff(factors[1:]) > 0).all()
    power = backoff_scores.discounts(np.array([0, *(1e6 / np.arange(1, 7) ** 2), 9]))
    assert np.allclose(power[1:], [(r / (r + 1) - 1 / 6) / (5 / 6) for r in range(1, 6)])


def test_quality_counts_of_a_text():
    text = "a b c a b c\n\na b c a b c\n #x# | é"
    counts = quality_votes.text_counts(text)
    assert [counts[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [15, 17, 3, 1, 12]
    assert quality_votes.text_counts("")["n_words"] == 0


def test_votes_separate_junk_from_prose(docs):
    rng = random.Random(6)
    clean = [(i, prose(i, rng.randint(60, 200), "abcdefghijklmnopqrst")) for i in range(80)]
    junk = [(100 + i, prose(i, 150).replace(" ", rng.choice(["### ", " | ", "%%% "]))) for i in range(20)]
    short = [(200, "only few words"), (201, "one two three " * 40), *[(i and i + 300, t) for i, t in ODD]]
    found = quality_votes.judge_quality(docs([*clean, *junk, *short])).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(80))
    assert {r.doc_id for r in found if r.base_failed} >= {200, 201, 301, 302, 303}


def test_empty_tables(docs):
    empty = docs([])
    assert quality_votes.judge_quality(empty).count() == 0
    assert piece_tokens.token_digests(empty, model_bytes()).count() == 0
    assert backoff_scores.score_texts(empty.select("doc_id", F.lit(False).alias("held_out"), "text")).count() == 0
