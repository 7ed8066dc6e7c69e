from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stemline.llm.suffix_arrays import NOT_FOUND, SEPARATOR, SuffixArray

TEXTS = st.lists(st.lists(st.integers(1, 2), max_size=40), min_size=1, max_size=4)
# Large symbols cannot be packed together into one sort key, which exercises every prefix-doubling step.
SCALES = st.sampled_from([1, 2**20, 2**60])


def concat_texts(
    texts: list[list[int]], scale: int, terminator: int = SEPARATOR
) -> list[int]:
    return [
        symbol for text in texts for symbol in (*(scale * n for n in text), terminator)
    ]


def common_prefix_length(left: list[int], right: list[int]) -> int:
    return next(
        n for n, (a, b) in enumerate(zip(left, right)) if a != b or a == SEPARATOR
    )


@given(TEXTS, SCALES, st.randoms())
@settings(deadline=None)
def test_longest_previous_factors_match_brute_force(texts, scale, rng):
    symbols = concat_texts(texts + texts[:1], scale)
    positions = [n for n in range(len(symbols)) if rng.random() < 0.8]
    mask = np.isin(np.arange(len(symbols)), positions)
    lengths, sources = SuffixArray(np.array(symbols), 41).longest_previous_factors(mask)
    for n in positions:
        prefix_lengths = [
            common_prefix_length(symbols[n:], symbols[m:]) for m in positions if m < n
        ]
        assert lengths[n] == max(prefix_lengths, default=0)
        if lengths[n]:
            assert (
                sources[n] < n
                and common_prefix_length(symbols[n:], symbols[sources[n] :])
                == lengths[n]
            )


@given(TEXTS, TEXTS, SCALES)
@settings(deadline=None)
def test_search_finds_every_occurrence_of_every_length(texts, queries, scale):
    symbols = concat_texts(texts, scale)
    query = concat_texts(queries, scale, NOT_FOUND)
    index = SuffixArray(np.array(symbols), 40)
    actual = {
        (start, position, length)
        for length, *matches in index.search(np.array(query))
        for start, low, high in zip(*matches)
        for position in index.order[low:high]
    }
    assert actual == {
        (start, position, length + 1)
        for start in range(len(query))
        for position in range(len(symbols))
        for length in range(common_prefix_length(query[start:], symbols[position:]))
    }
