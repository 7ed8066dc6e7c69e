"""Line-based diff of two text file versions using the longest common subsequence (LCS).

LCS lengths use the bit-vector algorithm of Crochemore, Iliopoulos, Pinzon and Reid (2001). Line
alignment uses Hirschberg's algorithm (1975), which keeps memory usage low even for large files.
"""

from __future__ import annotations

import io
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np

Lines = Sequence[bytes]

_STRIP_LINES = 8_192


def split_lines(content: bytes) -> list[bytes]:
    """Split content on LF, keeping line endings and any unterminated final line."""
    return io.BytesIO(content).readlines()


def _lcs_lengths(old: Lines, new: Lines) -> np.ndarray:
    """Return the LCS length between ``new`` and each prefix of ``old``."""
    increments = [np.zeros(1, np.uint8)]
    carries = [0] * len(new)
    for start in range(0, len(old), _STRIP_LINES):
        strip = old[start : start + _STRIP_LINES]
        line_masks: dict[bytes, int] = defaultdict(int)
        for position, line in enumerate(strip):
            line_masks[line] |= 1 << position
        unmatched = full_mask = (1 << len(strip)) - 1
        for i, line in enumerate(new):
            match_bits = unmatched & line_masks.get(line, 0)
            total = unmatched + match_bits + carries[i]
            carries[i] = total >> len(strip)
            unmatched = (total | unmatched - match_bits) & full_mask
        matched = (unmatched ^ full_mask).to_bytes(len(strip) // 8 + 1, "little")
        bits = np.unpackbits(np.frombuffer(matched, np.uint8), bitorder="little")
        increments.append(bits[: len(strip)])
    return np.concatenate(increments).cumsum(dtype=np.int64)


def _common_prefix_suffix_lengths(old: Lines, new: Lines) -> tuple[int, int]:
    """Return the lengths of the common prefix and the non-overlapping common suffix."""
    min_len = min(len(old), len(new))
    prefix_len = next((i for i in range(min_len) if old[i] != new[i]), min_len)
    suffix_len = next(
        (i for i in range(min_len - prefix_len) if old[-1 - i] != new[-1 - i]),
        min_len - prefix_len,
    )
    return prefix_len, suffix_len


def count_common_lines(old: Lines, new: Lines) -> int:
    prefix_len, suffix_len = _common_prefix_suffix_lengths(old, new)
    lengths = _lcs_lengths(
        old[prefix_len : len(old) - suffix_len], new[prefix_len : len(new) - suffix_len]
    )
    return prefix_len + int(lengths[-1]) + suffix_len


def find_line_origins(old: Lines, new: Lines, offset: int = 0) -> list[int | None]:
    """Return the matching index in ``old`` for each line of ``new``, or None for added lines."""
    prefix_len, suffix_len = _common_prefix_suffix_lengths(old, new)
    old_middle = old[prefix_len : len(old) - suffix_len]
    new_middle = new[prefix_len : len(new) - suffix_len]
    start = offset + prefix_len
    if set(old_middle).isdisjoint(new_middle):
        origins = [None] * len(new_middle)
    elif len(new_middle) == 1:
        origins = [start + old_middle.index(new_middle[0])]
    else:
        left = new_middle[: len(new_middle) // 2]
        right = new_middle[len(new_middle) // 2 :]
        backward_lengths = _lcs_lengths(old_middle[::-1], right[::-1])[::-1]
        split = int((_lcs_lengths(old_middle, left) + backward_lengths).argmax())
        origins = find_line_origins(
            old_middle[:split], left, start
        ) + find_line_origins(old_middle[split:], right, start + split)
    return [
        *range(offset, start),
        *origins,
        *range(start + len(old_middle), offset + len(old)),
    ]


class LineRun(NamedTuple):
    """Consecutive lines, either retained starting at old index ``origin`` or added by ``node``."""

    n_lines: int
    origin: int | None
    node: int | None = None


def run_length_encode(line_origins: Sequence[int | None]) -> list[LineRun]:
    offsets = (
        None if origin is None else origin - i for i, origin in enumerate(line_origins)
    )
    sizes = [len(list(group)) for _, group in groupby(offsets)]
    return [
        LineRun(size, line_origins[start])
        for size, start in zip(sizes, accumulate(sizes, initial=0))
    ]


def compose_runs(
    earlier: Sequence[LineRun], later: Sequence[LineRun]
) -> Iterator[LineRun]:
    """Compose two consecutive diffs into line runs relative to the base of ``earlier``."""
    starts = list(accumulate((run.n_lines for run in earlier), initial=0))
    for run in later:
        if run.origin is None:
            yield run
            continue
        position = run.origin
        end = run.origin + run.n_lines
        while position < end:
            i = bisect_right(starts, position) - 1
            _, origin, node = earlier[i]
            size = min(end, starts[i + 1]) - position
            yield LineRun(
                size, None if origin is None else origin + position - starts[i], node
            )
            position += size
