"""Vectorised tokenisation and n-gram hashing for batches of texts, with no per-token Python loop."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SEPARATOR, ALPHANUMERIC, SYMBOL, IDEOGRAPH = range(4)

_ENCODING = "utf-32-le"
_CHARACTER_BYTES = 4
# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, with a space after each text, and the text boundary offsets."""
    joined = " ".join([*texts, ""]).encode(_ENCODING)
    return np.frombuffer(joined, "<u4"), lengths_to_bounds(
        [len(text) + 1 for text in texts]
    )


def translate(
    code_points: np.ndarray, *mappers: Callable[[str], int]
) -> Iterator[np.ndarray]:
    """Apply each mapper to every character via a lookup table, calling it once per distinct character."""
    indices = code_points.astype(np.intp)
    counts = np.bincount(indices)
    distinct_points = np.flatnonzero(counts)
    for mapper in mappers:
        lookup = np.zeros(len(counts), "<u4")
        lookup[distinct_points] = [
            mapper(chr(code_point)) for code_point in distinct_points.tolist()
        ]
        yield lookup.take(indices)


def lower_case(character: str) -> int:
    """Return the code point of the lower-cased character."""
    return ord(character.lower()[0])


def word_kind(character: str) -> int:
    """Classify a character for tokenisation. Wide alphanumerics are single tokens, as their scripts use no spaces."""
    if not character.isalnum():
        return SEPARATOR
    return IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else ALPHANUMERIC


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, ordered by start position."""
    count = max(len(hashes) - n + 1, 0)
    combined = np.full(count, n, np.uint64)
    for offset in range(n):
        combined ^= hashes[offset : offset + count]
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


@dataclass(frozen=True)
class Words:
    """The tokens of a batch of texts, in order. Text ``i`` spans tokens ``bounds[i]`` up to ``bounds[i + 1]``."""

    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    spellings: list[bytes]

    @classmethod
    def of(
        cls,
        texts: Sequence[str],
        classify: Callable[[str], int] = word_kind,
        fold: Callable[[str], int] = lower_case,
    ) -> "Words":
        """Tokenise texts into maximal runs of one character class, normalising each character with ``fold``.

        ``classify`` assigns the classes and must map a space to ``SEPARATOR``. Separators are dropped, and each
        ``IDEOGRAPH`` character is its own token.
        """
        code_points, text_bounds = to_code_points(texts)
        char_classes, folded = translate(code_points, classify, fold)
        run_starts = np.flatnonzero(
            (char_classes != np.roll(char_classes, 1)) | (char_classes == IDEOGRAPH)
        )
        token_runs = np.flatnonzero(char_classes[run_starts] != SEPARATOR)
        starts = run_starts[token_runs]
        lengths = run_starts[token_runs + 1] - starts
        token_chars = folded.compress(char_classes != SEPARATOR)
        buffers = [
            None,
            pa.py_buffer(lengths_to_bounds(lengths) * _CHARACTER_BYTES),
            pa.py_buffer(token_chars),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_bounds)
        starts -= np.repeat(text_bounds[:-1], np.diff(bounds))
        vocabulary_bytes = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            bounds, starts, lengths, encoded.indices.to_numpy(), vocabulary_bytes
        )

    def vocabulary(self) -> list[str]:
        """Return the distinct tokens, indexed by ``codes``."""
        return [token.decode(_ENCODING) for token in self.spellings]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings),
            np.uint64,
            len(self.spellings),
        )[self.codes]
