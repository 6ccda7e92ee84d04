"""Made-up words and texts for the tests of the corpus operators."""

import random

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def word_list(seed: int, n: int = 400, letters: str = LETTERS) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


def text_of(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choices(words, k=n))


def edited(rng: random.Random, text: str, changes: int) -> str:
    """``text`` with some words replaced by new ones."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), changes):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)
