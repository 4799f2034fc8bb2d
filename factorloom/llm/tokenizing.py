"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from factorloom.llm.batches import (
    pack_binary_column,
    cache_per_worker,
    unpack_binary_column,
)
from factorloom.llm.words import lengths_to_bounds, ngram_hashes

DEFAULT_FILE = "byte_bpe_50k.json"
ENCODE_BATCH_BYTES = 2 * 2**20

_CACHE_SLOT_BITS = 20
_FIELD_BYTES = 24
# Maps each value length to a mask of the bytes it occupies in a field.
_FIELD_MASKS = np.tri(_FIELD_BYTES, k=-1, dtype=bool)
_WORDS_PER_ROW = 128
_CUT_BEFORE = 1
_CUT_BETWEEN = 2
_ENDS_LETTER = 4
_ENDS_IN_STOP = 8
# Latin, Greek and Cyrillic letters that are classified the same way in all Unicode versions.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ωА-я]"
_PLAIN_WORD = f"^ ?{_LETTER}+$"
# Model options that make tokenization depend on word boundaries or make it nondeterministic.
_WORD_OPTIONS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
    "dropout",
)
_WHITESPACE_BYTES = b" \n"
_PUNCTUATION_BYTES = b".,;:!?"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, vocabulary size, end-of-document token id and ``settings``."""

    definition: str
    size: int
    end_id: int
    settings: dict

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 0) -> "Vocabulary":
        """Load a tokenizer file, by default the byte-level one in ``$TOKENIZER_DIR``. Only the driver needs the file."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text(encoding="utf-8")
        size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(definition, size, end_id, json.loads(definition) | {"model": None})

    @property
    def dtype(self) -> np.dtype:
        """The little-endian dtype of token ids in binary columns: uint16 if all ids fit, otherwise uint32."""
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")

    def encoder(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Return a function that tasks call to get their worker's cached encoder."""
        return cache_per_worker(spark, lambda: Encoder(self))


def compute_checksums(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each id sequence delimited by ``bounds``, serialized as little-endian uint32."""
    return np.fromiter(
        map(zlib.crc32, np.split(ids.astype("<u4", copy=False), bounds[1:-1])), np.int64
    )


class Encoder:
    """Caching encoder that produces the same ids as the tokenizer, without its template's special tokens.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words and only
    cache misses are tokenized. Texts are passed unsplit to any other tokenizer.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Each task has one core, so a thread pool would only compete with other tasks for CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pair_flags = _pair_flags(vocabulary.settings).ravel()
        self._plain = (
            _PlainWords.of(self._tokenizer) if self._pair_flags.any() else None
        )
        self._cache = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the text boundary offsets."""
        content, text_bounds = unpack_binary_column(texts, np.uint8)
        flags = self._pair_flags.take(content[:-1].astype(np.uint16) << 8 | content[1:])
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_bounds] = True
        flags[is_boundary[1:-1]] = 0
        is_boundary[:-2] |= flags & _CUT_BEFORE != 0
        is_boundary[1:-1] |= flags & _CUT_BETWEEN != 0
        is_boundary[2:-1] |= (flags[:-1] & _ENDS_LETTER != 0) & (
            flags[1:] & _ENDS_IN_STOP != 0
        )
        split_offsets = np.flatnonzero(is_boundary)
        words = pack_binary_column(content, split_offsets).dictionary_encode()
        ids, word_bounds = unpack_binary_column(
            self._ids_of(words.dictionary).take(words.indices), self._vocabulary.dtype
        )
        bounds = word_bounds[np.searchsorted(split_offsets, text_bounds)]
        return np.insert(ids, bounds[1:], self._vocabulary.end_id), bounds + np.arange(
            len(bounds)
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        ids = self._cache.get(words)
        if self._plain:
            ids = self._filled(ids, words, self._plain.tokenize, _PLAIN_WORD)
        return self._filled(ids, words, self._tokenize, "")

    def _filled(
        self, ids: pa.Array, words: pa.Array, tokenize: Callable, pattern: str
    ) -> pa.Array:
        """Fill in missing ids by tokenizing the words that match ``pattern``, and cache the results."""
        is_pending = ids.is_null().to_numpy(zero_copy_only=False)
        matches = pc.match_substring_regex(
            words.filter(is_pending).cast(pa.string()), pattern
        )
        is_pending[is_pending.copy()] = matches.to_numpy(zero_copy_only=False)
        if not is_pending.any():
            return ids
        pending_words = words.filter(is_pending)
        tokens, bounds = tokenize(pending_words.to_numpy(zero_copy_only=False).tolist())
        new_ids = pack_binary_column(tokens.astype(self._vocabulary.dtype), bounds)
        self._cache.put(pending_words, new_ids)
        return pc.replace_with_mask(ids, is_pending, new_ids)

    def _tokenize(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return _encode_texts(self._tokenizer, [word.decode() for word in words])


class _WordCache:
    """A 48 MB direct-mapped cache of token ids for short words. Hash collisions overwrite the existing entry."""

    def __init__(self):
        self._entries = np.zeros((2**_CACHE_SLOT_BITS, 2, _FIELD_BYTES), np.uint8)

    def get(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, or null on a cache miss."""
        keys = _to_fixed_width(words)
        entries = self._entries.take(self._slots(keys), axis=0)
        is_hit = reduce(
            np.logical_and,
            (entries[:, 0].view(np.uint64) == keys.view(np.uint64)).T,
            keys[:, -1] > 0,
        )
        lengths = entries[:, 1, -1] * is_hit
        ids = entries[:, 1].ravel().compress(_FIELD_MASKS.take(lengths, axis=0).ravel())
        return pc.if_else(
            is_hit, pack_binary_column(ids, lengths_to_bounds(lengths)), None
        )

    def put(self, words: pa.Array, ids: pa.Array) -> None:
        entries = np.stack([_to_fixed_width(words), _to_fixed_width(ids)], axis=1)
        entries = entries[entries[:, :, -1].all(axis=1)]
        self._entries[self._slots(entries[:, 0])] = entries

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        n_parts = _FIELD_BYTES // 8
        return (
            ngram_hashes(keys.view(np.uint64).ravel(), n_parts)[::n_parts]
            >> np.uint64(64 - _CACHE_SLOT_BITS)
        ).view(np.int64)


@dataclass(frozen=True)
class _PlainWords:
    """Fast path that halves the cost of words needing no pre-tokenization by concatenating them for the BPE model.

    Words are mapped to the byte-level alphabet and separated by a byte that appears in no merge rule.
    """

    model: Tokenizer
    alphabet: np.ndarray
    separator_id: int

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_PlainWords | None":
        # Printable bytes map to themselves; the rest map to code points starting at 256.
        alphabet = np.arange(256, dtype="<u4")
        is_remapped = ~np.isin(alphabet, list(map(ord, ByteLevel.alphabet())))
        alphabet[is_remapped] = 256 + np.arange(is_remapped.sum())
        model = tokenizer.model
        separator = chr(alphabet[0])
        if not isinstance(model, BPE) or any(
            getattr(model, option) for option in _WORD_OPTIONS
        ):
            return None
        if [token for token in tokenizer.get_vocab() if separator in token] != [
            separator
        ]:
            return None
        return cls(Tokenizer(model), alphabet, tokenizer.token_to_id(separator))

    def tokenize(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        rows = (
            b"\0".join([*words[i : i + _WORDS_PER_ROW], b""])
            for i in range(0, len(words), _WORDS_PER_ROW)
        )
        mapped_rows = [
            self.alphabet.take(np.frombuffer(row, np.uint8))
            .tobytes()
            .decode("utf-32-le")
            for row in rows
        ]
        ids, _ = _encode_texts(self.model, mapped_rows)
        ends = np.flatnonzero(ids == self.separator_id)
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_bounds(
        list(map(len, ids))
    )


def _to_fixed_width(column: pa.Array) -> np.ndarray:
    """Zero-pad each value to a fixed width, with its length in the last byte. Oversized values become all zeros."""
    content, bounds = unpack_binary_column(column, np.uint8)
    lengths = np.where(np.diff(bounds) < _FIELD_BYTES, np.diff(bounds), 0)
    fields = np.lib.stride_tricks.sliding_window_view(
        np.pad(content, (0, _FIELD_BYTES)), _FIELD_BYTES
    )[bounds[:-1]]
    fields *= _FIELD_MASKS.take(lengths, axis=0)
    fields[:, -1] = lengths
    return fields


def _pair_flags(settings: dict) -> np.ndarray:
    """Build a lookup table of byte-pair flags marking where text can be split without changing its token ids.

    It is safe to split before a space or newline followed by a visible character, after such a newline, and
    between a letter and a punctuation mark.
    """
    flags = np.zeros((256, 256), np.uint8)
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    added_tokens = settings.get("added_tokens") or []
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_context_sensitive = settings.get("normalizer") or pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        not is_byte_level
        or is_context_sensitive
        or not all(map(_is_self_contained, added_tokens))
    ):
        return flags
    unsafe_bytes = {
        0x7F,
        *_UNICODE_SPACE_LEAD_BYTES,
        *(token["content"].encode()[0] for token in added_tokens),
    }
    visible_bytes = [byte for byte in range(ord("!"), 256) if byte not in unsafe_bytes]
    flags[np.ix_(list(_WHITESPACE_BYTES), visible_bytes)] |= _CUT_BEFORE
    flags[ord("\n"), visible_bytes] |= _CUT_BETWEEN
    flags[:, list(_PUNCTUATION_BYTES)] |= _ENDS_IN_STOP
    for letter in re.findall(_LETTER, "".join(map(chr, range(0x800)))):
        flags[(..., *letter.encode())] |= _ENDS_LETTER
    return flags


def _is_self_contained(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token.get(option) for option in ("lstrip", "rstrip", "single_word")
    )
    return not is_context_sensitive and set(added_token["content"].encode()).isdisjoint(
        _WHITESPACE_BYTES + _PUNCTUATION_BYTES
    )
