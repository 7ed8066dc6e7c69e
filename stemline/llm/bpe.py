"""Byte-pair encoding and decoding with an index of pair occurrences.

Merges are vectorized across words. Each task concatenates the distinct words in a block of texts
and maps each mergeable pair to its positions. It then applies merges in ascending rank order, each
at all its positions at once, and indexes the newly created pairs. No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemline.llm.blocks import TextBatch, WordBatch, sizes_to_offsets, run_start_mask
from stemline.llm.columns import block_udf, valid_utf8_text, with_struct_fields

# Maximum bytes of text per pair index. Each rank costs a few array operations per index.
INDEX_BYTES = 4 << 20
DECODE_TOKENS = 1 << 18

_SLICE_SIZE = 1 << 17

# Default byte-level pre-tokenizer pattern, used unless the tokenizer file specifies one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_COLLAPSE_WHITESPACE_SPEC = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_ASCII_SPACE_TABLE = bytes(bytes([byte]).isspace() for byte in range(256))
# The second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_TABLE = bytes(byte in (0x80, 0x81, 0x9A, 0xC2) for byte in range(256))


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE vocabulary and pre-tokenizer, with an optional end-of-word suffix."""

    pattern: regex.Pattern
    normalizers: tuple[str, ...]
    special_ids: dict[str, int]
    # Token id of each byte within a word (row 0) and at the end of a word (row 1).
    byte_ids: np.ndarray
    # Left, right and merged token id for each rank.
    merges: np.ndarray
    # Decoded bytes for each token id, and the separator placed between tokens.
    spellings: pa.Array
    joiner: bytes

    @classmethod
    def load(cls, path: str | Path) -> Tokenizer:
        """Load a ``tokenizer.json``. Raise ValueError if it uses an unsupported feature."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model, decoder = spec["model"], spec["decoder"]
        _require_supported(model["type"] == "BPE", "models other than BPE")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _require_supported(not model.get(option), option)
        for option in ("single_word", "lstrip", "rstrip", "normalized"):
            _require_supported(
                not any(token[option] for token in spec["added_tokens"]),
                f"{option} tokens",
            )
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        _require_supported(
            not regex.search(r"\s", "".join(special_ids)),
            "added tokens with white space",
        )
        _require_supported(
            not decoder or decoder["type"] == "ByteLevel",
            "decoders other than ByteLevel",
        )

        vocab = model["vocab"]
        byte_chars = _bytes_to_unicode()
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        token_bytes = [b""] * (max([*vocab.values(), *special_ids.values()]) + 1)
        creation_rank = np.full(len(token_bytes), -1)
        np.maximum.at(creation_rank, merges[:, 2], np.arange(len(merges)))
        _require_supported(
            (creation_rank[merges[:, :2]].T < np.arange(len(merges))).all(),
            "merges out of order",
        )

        unicode_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
        for token, token_id in vocab.items():
            raw = token.translate(unicode_to_byte).encode("latin-1")
            token_bytes[token_id] = raw if decoder else token.encode()
        for token, token_id in special_ids.items():
            token_bytes[token_id] = token.encode()
        pattern = regex.compile(_parse_split_pattern(spec["pre_tokenizer"]))
        return cls(
            pattern=pattern,
            normalizers=_parse_normalizers(
                spec["normalizer"], drops_spaces=not pattern.search(" \n")
            ),
            special_ids=special_ids,
            byte_ids=np.array(
                [
                    [vocab[char + suffix] for char in byte_chars]
                    for suffix in ("", word_suffix)
                ]
            ),
            merges=merges,
            spellings=pa.array(token_bytes, pa.binary()),
            joiner=b"" if decoder else b" ",
        )

    def split(self, text: str) -> list[str]:
        """Normalize text that contains no special tokens and split it into words."""
        for normalizer in self.normalizers:
            if normalizer == "Lowercase":
                # Lowercasing is per character, so a sigma never takes its word-final form.
                text = text.replace("Σ", "σ").lower()
            else:
                text = unicodedata.normalize(normalizer, text)
        return self.pattern.findall(text)


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` into ``token_ids`` without truncation. Null text yields no tokens.

    No special tokens are added, but any that appear literally in the text map to their ids. Invalid
    UTF-8 bytes are read as U+FFFD. Rows are encoded independently, including duplicates.
    """
    encode_udf = block_udf(
        partial(_encode_block, tokenizer), "token_ids array<int>", INDEX_BYTES
    )
    return with_struct_fields(documents, encode_udf(valid_utf8_text()))


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``decoded`` column by applying :func:`decode_tokens` to ``token_ids``."""
    return df.withColumn("decoded", decode_tokens(F.col("token_ids"), tokenizer))


def decode_tokens(token_ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode an array of token ids to text, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. A null array decodes to an
    empty string, and null or unknown ids are skipped.
    """
    decode_udf = block_udf(
        partial(_decode_block, tokenizer), "decoded string", DECODE_TOKENS
    )
    return decode_udf(token_ids).decoded


def _require_supported(supported: bool, feature: str) -> None:
    if not supported:
        raise ValueError(f"unsupported in a tokenizer file: {feature}")


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its own character if visible, else to the next code point from U+0100."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != 0x20 else next(fallback_code_points))
        for b in range(256)
    ]


def _parse_normalizers(spec: dict | None, drops_spaces: bool) -> tuple[str, ...]:
    steps = spec.get("normalizers", [spec]) if spec else []
    names = tuple(
        step["type"]
        for step in steps
        if not (drops_spaces and step == _COLLAPSE_WHITESPACE_SPEC)
    )
    _require_supported(
        {"NFC", "NFD", "Lowercase"}.issuperset(names), f"the normalizers {names}"
    )
    return names


def _parse_split_pattern(spec: dict | None) -> str:
    _require_supported(bool(spec), "no pre-tokenizer")
    *splits, last = spec.get("pretokenizers", [spec])
    _require_supported(
        last["type"] == "ByteLevel" and not last["add_prefix_space"],
        "this pre-tokenizer",
    )
    _require_supported(
        len(splits) == (0 if last["use_regex"] else 1), "several split patterns or none"
    )
    if not splits:
        return _BYTE_LEVEL_PATTERN
    _require_supported(
        splits[0].get("invert") and splits[0]["behavior"] == "Removed",
        "this kind of split",
    )
    return splits[0]["pattern"]["Regex"]


class _PairIndex:
    """A doubly linked list of symbols, with pair start positions indexed by merge rank."""

    def __init__(self, tokenizer: Tokenizer, symbols: np.ndarray):
        self.symbols = symbols
        self._merges = tokenizer.merges
        self._gap = len(tokenizer.spellings)
        keys = self._key(self._merges[:, 0], self._merges[:, 1])
        self._ranks = np.argsort(keys)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)
        self._next = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, len(symbols), _SLICE_SIZE):
            self._enter(
                start
                + np.flatnonzero(symbols[start : start + _SLICE_SIZE] != self._gap)
            )

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(self._gap + 1) + right

    def _enter(self, positions: np.ndarray) -> None:
        keys = self._key(self.symbols[positions], self.symbols[self._next[positions]])
        key_indices = self._keys.searchsorted(keys)
        is_mergeable = self._keys[key_indices] == keys
        entries = self._ranks[key_indices[is_mergeable]] << 32 | positions[is_mergeable]
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = run_start_mask(ranks).nonzero()[0]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), None])
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def merge_all(self) -> None:
        while self._active:
            rank = heapq.heappop(self._active)
            left, right, merged = self._merges[rank].tolist()
            positions = np.concatenate(self._positions.pop(rank), dtype=np.int64)
            # Drop stale entries: a lower-ranked merge may have consumed a symbol since indexing.
            positions = positions[
                (self.symbols[positions] == left)
                & (self.symbols[self._next[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._without_overlaps(np.unique(positions))
            right_positions = self._next[positions]
            next_positions = self._next[right_positions]
            self.symbols[positions], self.symbols[right_positions] = merged, self._gap
            self._next[positions], self._previous[next_positions] = (
                next_positions,
                positions,
            )
            self._enter(np.concatenate([self._previous[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def _split_at_whitespace(texts: TextBatch) -> WordBatch:
    """Split texts where whitespace begins. Words and normalization never cross these boundaries."""
    is_space = texts.classify(_ASCII_SPACE_TABLE)
    is_boundary = is_space[1:] > is_space[:-1]
    is_boundary[1:] &= texts.classify(_MULTIBYTE_SPACE_TABLE)[:-2] == 0
    return texts.split(is_boundary)


def _index_words(
    tokenizer: Tokenizer, chunks: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct words, word codes and chunk offsets. Special tokens get the lowest codes."""
    special_codes = {token: code for code, token in enumerate(tokenizer.special_ids)}
    longest_first = sorted(special_codes, key=len, reverse=True)
    special_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
    )
    chunk_texts = chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False)
    has_special_tokens = special_pattern.search(" ".join(chunk_texts))

    word_codes: dict[str, int] = {}
    codes, offsets = array("i"), array("i", [0])
    for chunk in chunk_texts:
        for part in special_pattern.split(chunk) if has_special_tokens else (chunk,):
            if part in special_codes:
                codes.append(special_codes[part])
                continue
            for word in tokenizer.split(part):
                codes.append(
                    word_codes.setdefault(word, len(special_codes) + len(word_codes))
                )
        offsets.append(len(codes))
    return (
        pa.array(list(word_codes), pa.large_string()),
        np.array(codes),
        np.array(offsets),
    )


def _encode_words(
    tokenizer: Tokenizer, words: TextBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all special tokens and words, with their offsets."""
    sentinel = len(tokenizer.spellings)
    data = np.frombuffer(words.data, np.uint8)
    symbols = tokenizer.byte_ids[0].astype(np.int32)[data]
    symbols[words.offsets[1:] - 1] = tokenizer.byte_ids[1][data[words.offsets[1:] - 1]]
    index = _PairIndex(tokenizer, np.insert(symbols, words.offsets, sentinel))
    index.merge_all()
    token_positions = np.flatnonzero(index.symbols != sentinel)
    sizes = np.diff(
        np.searchsorted(token_positions, words.offsets + np.arange(len(words.offsets)))
    )
    special_ids = np.array(list(tokenizer.special_ids.values()), np.int32)
    ids = np.concatenate([special_ids, index.symbols[token_positions]])
    return ids, sizes_to_offsets(np.concatenate([np.ones_like(special_ids), sizes]))


def _encode_block(tokenizer: Tokenizer, texts: pa.Array) -> tuple[pa.Array]:
    chunks = _split_at_whitespace(TextBatch.of(texts))
    words, word_codes, chunk_offsets = _index_words(tokenizer, chunks.vocabulary)
    ids, offsets = _encode_words(tokenizer, TextBatch.of(words))
    id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
    # Concatenate token ids from words into distinct chunks, then from chunks into texts.
    for codes, group_offsets in (
        (word_codes, chunk_offsets),
        (chunks.codes, chunks.offsets),
    ):
        id_lists = id_lists.take(codes)
        id_lists = pa.ListArray.from_arrays(
            id_lists.offsets.take(group_offsets), id_lists.values
        )
    return (id_lists,)


def _decode_block(tokenizer: Tokenizer, lists: pa.ListArray) -> tuple[list[str]]:
    ids = lists.flatten().fill_null(-1).to_numpy()
    valid_indices = np.flatnonzero((ids >= 0) & (ids < len(tokenizer.spellings)))
    offsets = np.searchsorted(
        valid_indices, sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    )
    tokens = pa.ListArray.from_arrays(
        offsets.astype(np.int32), tokenizer.spellings.take(ids[valid_indices])
    )
    raw_texts = pc.binary_join(tokens, tokenizer.joiner).to_pylist()
    return ([text.decode(errors="replace") for text in raw_texts],)
