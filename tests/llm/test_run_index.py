"""Matching statistics against a plain search."""

import random

import numpy as np
import pytest

from geozone.llm.run_index import END, RunIndex


@pytest.mark.parametrize("letters", ["a", "ab", "abcd"])
def test_match_lengths(letters):
    draw = random.Random(4)
    for most in (3, 12, 1000):
        indexed = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(12)]
        indexed += [indexed[0], indexed[1] + indexed[2]]
        streamed = ["".join(draw.choices(letters + "z", weights=[9] * len(letters) + [1], k=draw.randint(0, 60))) for _ in range(9)] + [indexed[-1]]
        symbols = np.concatenate([[*text.encode(), END] for text in indexed]).astype(np.uint16)
        size = np.array([len(text) for text in streamed])
        got = RunIndex(symbols).match_lengths(np.frombuffer("".join(streamed).encode(), np.uint8), np.cumsum(size) - size, size, most)
        want = [max(n for n in range(min(most, len(text) - i) + 1) if any(text[i:i + n] in other for other in indexed))
                for text in streamed for i in range(len(text))]
        assert got.tolist() == want
