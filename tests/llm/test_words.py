"""The hashes of words, and the functions that make them on the executors."""

from __future__ import annotations

import numpy as np
from pyspark import cloudpickle

from tillroll.llm import words


def test_functions_that_hash_words_are_sent_without_their_tables():
    """Each used to take 16 MB of the driver's memory, however small the corpus."""
    data = words.lowered("a few words " * 10_000)
    here = words.shingles(data, 3)
    sent = cloudpickle.dumps(words.shingles)
    assert len(sent) < 100_000
    assert np.array_equal(cloudpickle.loads(sent)(data, 3), here)


def test_equal_words_have_equal_hashes_wherever_they_stand():
    long = "x" * (words.CHUNK + 5)
    data = words.lowered(f"one {'filler ' * 200_000}{long} One two {long}")
    found = words.word_hashes(data)
    assert found[0] == found[-3] != found[-2]
    assert found[-4] == found[-1]
    assert len(np.unique(found)) == 4
