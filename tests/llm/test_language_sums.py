"""A word's probability against the sum over all its segmentations, one by one.  All pieces are made up."""

from __future__ import annotations

from math import log

import numpy as np

from hashcatalog.llm import language_id

PIECES = ["a", "b", "ab", "abcabcabca", "bc", "c", "abc"]


def summed(word: str, chance: dict[str, float]) -> float:
    """log of the forward sum, scaled at every letter; the last ten sums are kept."""
    sums, scale = [1.0], 0.0
    for end in range(1, len(word) + 1):
        own = sum(sums[-n] * chance.get(word[end - n : end], chance["?"] if n == 1 else 0.0) for n in range(1, min(end, 10) + 1))
        sums = [x / own for x in [*sums[-9:], own]]
        scale += log(own)
    return scale


def test_long_pieces_and_long_words_are_scored_whole():
    counts = np.array([[5.0, 1], [1, 7], [3, 3], [40, 0], [2, 2], [1, 1], [0, 4]])
    model = language_id.Model(PIECES, ["x", "y"], counts)
    words = ["a", "abcabcabca", "abzab", "abc" * 20, "cab" * 1000, "bbbb", "z" * 700]
    got, n = model.score([*words, " ".join(words), "", "12"])
    for k in range(2):
        chance = dict(zip([*PIECES, "?"], model.chance[:, k]))
        want = [summed(w, chance) for w in words]
        assert np.allclose(got[:, k], [*want, sum(want), 0, 0])
    assert n.tolist() == [1] * len(words) + [len(words), 0, 0]
