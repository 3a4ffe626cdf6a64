import numpy as np
import pyarrow as pa
import pytest

from lumenfold.llm.minhash import Shingles
from tests.llm.prose import edited, random_text


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_jaccard_bounds_do_not_prune_similar_pairs(percent):
    texts = [
        edited(random_text(size, size), size * i // 18, i)
        for size in (9, 90, 2_700)
        for i in range(8)
    ]
    texts += ["", "a", "a b c d", "a b c d e", "a b c d e", " "]
    shingle_sets = Shingles.joined(
        [
            Shingles.of_words(pa.array(batch), 1).as_sets()
            for batch in (texts[:5], texts[5:])
        ]
    )
    left, right = np.triu_indices(len(texts), 1)
    pairs = [
        (set(texts[a].split()), set(texts[b].split()))
        for a, b in zip(left, right, strict=True)
    ]
    expected = [
        bool(left_set)
        and 100 * len(left_set & right_set) >= percent * len(left_set | right_set)
        for left_set, right_set in pairs
    ]
    assert (
        any(expected)
        and shingle_sets.similar(left, right, percent / 100).tolist() == expected
    )
