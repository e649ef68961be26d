import random
import re
from collections import Counter

import pytest

from ledgerline.llm import spelling_variants as sv

from .texts import ODD, prose


def neighbours(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b}
    near |= {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return near - {word}


def plain(texts):
    """All forms by trying every change of every word."""
    found = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found.update(w for w in re.findall("[a-zÀ-ÿ]+", lower) if len(w) >= 5)
    counts = {w: n for w, n in found.items() if n >= 3}
    letters = {c for w in counts for c in w}
    rows = {}
    for word, n in counts.items():
        near = [w for w in neighbours(word, letters) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        rows[word] = [form, word, n, len(near), counts.get(form)]
    for word, row in rows.items():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {word: tuple(row) for word, row in rows.items()}


@pytest.mark.parametrize("letters", ["ab", "abcdeé÷"])
def test_forms_equal_those_of_all_changes(docs, letters):
    rng = random.Random(letters)
    words = ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(400)]
    words += [w[:i] + rng.choice(letters) + w[i + 1 :] for w in words for i in [rng.randrange(len(w))]]
    texts = [" ".join(rng.choices(words, k=200)) + " " + (w + " ") * rng.randint(1, 9) for w in words[:150]]
    texts += [text for _, text in ODD] + ["Hello HELLO hello, hallo; hallo-hallo ÀÉÈÀÉ àéèàé", "x" * 50_000, prose(1, 50)]
    found = sv.spelling_variants(docs(list(enumerate(texts))).repartition(3)).collect()
    assert len(found) == len({r.word for r in found})
    assert {r.word: tuple(r)[1:] for r in found} == plain(texts)


@pytest.mark.parametrize("frequent", [0, 50, 10_000])
def test_lookups_meet_every_neighbour(frequent):
    """For any dictionary, the two lists a word looks up hold all words one letter away."""
    rng = random.Random(frequent)
    letters = "abc"
    pairs = ["^" + a for a in letters] + [a + b for a in letters for b in letters + "$"]
    grams = pairs + [p + c for p in pairs if p[-1] != "$" for c in letters + "$"]
    chosen = {g: rng.randint(33, 99) for g in rng.sample(grams, min(frequent, len(grams)))}
    for _ in range(300):
        word = "".join(rng.choices(letters, k=rng.randint(5, 12)))
        asked = set(sv.lookups(word, chosen))
        assert len(asked) == 6
        for near in neighbours(word, letters):
            if len(near) >= 5:
                assert asked & set(sv.index_entries(near, chosen)), (word, near)


def test_chains_of_forms_and_tables_without_words(docs):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]
    text = " ".join(" ".join([w] * 3 * 2**i) for i, w in enumerate(chain))
    found = {r.word: (r.form, r.root) for r in sv.spelling_variants(docs([(1, text)])).collect()}
    assert found == {w: (f, "bbbbb") for w, f in zip(chain, [*chain[1:], None])}
    assert sv.spelling_variants(docs([])).count() == 0
    assert sv.spelling_variants(docs([(1, None), (2, "some words")])).count() == 0
