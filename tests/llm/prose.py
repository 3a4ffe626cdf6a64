"""Synthetic text generators for tests."""

import random
import string

EDGE_CASE_TEXTS = {
    901: None,
    902: "",
    903: " \t\n ",
    904: "x",
    905: "42 %",
    906: "Ünï 漢字 🙂\x00 end\r\n",
    -(2**62): "first",
}


def random_words(
    count: int, seed: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(count: int, seed: int, alphabet: str = string.ascii_lowercase) -> str:
    return " ".join(random_words(count, seed, alphabet))


def edited(text: str, num_edits: int, seed: int) -> str:
    """Return a near-duplicate of `text` with `num_edits` words replaced at random."""
    words = text.split(" ")
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    for position, word in zip(
        positions, random_words(num_edits, seed + 10**6), strict=True
    ):
        words[position] = word
    return " ".join(words)
