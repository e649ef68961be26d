"""Made-up texts for the tests."""

import random


def prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


#: Null, empty, blank, one word, odd characters, repeated rows and a missing id, made up for the tests.
ODD = [
    (1, None), (2, ""), (3, " \t\n"), (4, "word"), (5, "Ünï \x00 日本語 😀 ▁x"), (6, "word"), (6, "word"), (None, "word"), (7, "a " * 3000),
]
