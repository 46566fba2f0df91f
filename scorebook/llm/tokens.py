"""Encode texts as token ids using a `tokenizers` vocabulary file."""

import os
import zlib
from abc import ABC, abstractmethod
from array import array
from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scorebook.llm.texts import bytes_to_texts, texts_to_bytes

# Larger batches benefit more from fragment deduplication.
TEXT_BYTES_PER_CALL = 4 << 20

_SPACED_WORD_PATTERN = "^ [0-9A-Za-zÀ-ÖØ-öø-ÿ]+$"
PROBE_TEXT = (
    "It's 3.14, of the  U.S.A.\n\n  Élan,\tnaïve... \n« 東京 » ÿþ Ðð 2048 in the end. "
)
_MAY_START_FRAGMENT = np.array([chr(byte) in " \n.," for byte in range(256)])
_ASCII_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])

_REMEMBERED_BYTES = 48 << 20
_FRAGMENTS_PER_CALL = 64
_FRAGMENT_CACHE_SCHEMA = pa.schema(
    {"fragment": pa.large_string(), "ids": pa.large_binary()}
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ids_crc32(ids: np.ndarray) -> int:
    """Compute the CRC32 of `ids` as little-endian uint32, regardless of their storage dtype."""
    return zlib.crc32(ids.astype("<u4"))


def find_fragment_starts(data: np.ndarray) -> np.ndarray:
    """Find UTF-8 byte offsets that no token spans, assuming word-level pre-tokenization.

    Splits occur where whitespace begins, and between a Latin word and a following period or comma.
    An offset is skipped if the preceding character is from a Unicode block that contains whitespace.
    """
    offsets = np.flatnonzero(_MAY_START_FRAGMENT.take(data))
    prev1, prev2, prev3 = (data.take(offsets - lag, mode="wrap") for lag in (1, 2, 3))
    is_accented = (
        (prev2 == 0xC3) & (prev1 != "×".encode()[1]) & (prev1 != "÷".encode()[1])
    )
    is_visible = (
        ((prev1 > 0x20) & (prev1 < 0x7F))
        | ((prev2 > 0xC2) & (prev2 < 0xE0))
        | (prev3 > 0xE3)
    )
    return offsets[
        np.where(
            data[offsets] <= 0x20, is_visible, _ASCII_ALPHANUMERIC[prev1] | is_accented
        )
    ]


def _tokenize_fragments(
    fragments: pa.Array, tokenize: Callable[[list[str]], list[bytes]]
) -> pa.Table:
    strings = fragments.to_numpy(zero_copy_only=False).tolist()
    ids = []
    for start in range(0, len(strings), _FRAGMENTS_PER_CALL):
        ids += tokenize(strings[start : start + _FRAGMENTS_PER_CALL])
    return pa.table([fragments, ids], schema=_FRAGMENT_CACHE_SCHEMA)


class FragmentEncoder(ABC):
    """Encodes texts fragment by fragment, for tokenizers with word-level pre-tokenization.

    Words repeat, so each distinct fragment is tokenized once and its ids are cached, which is
    several times faster. The cache size is bounded.
    """

    def __init__(self, max_token_id: int):
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._known = _FRAGMENT_CACHE_SCHEMA.empty_table()

    @abstractmethod
    def _tokenize_each(self, texts: list[str]) -> list[bytes]:
        """Return each text's token ids as the raw bytes of a `dtype` array."""

    def _tokenize_words(self, words: list[str]) -> list[bytes]:
        """Tokenize single space-prefixed words, with the same output as `_tokenize_each`."""
        return self._tokenize_each(words)

    def _from_fragments(self, texts: pa.Array) -> list[bytes]:
        data, bounds = texts_to_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[bounds] = is_split[find_fragment_starts(data)] = True
        splits = np.flatnonzero(is_split)
        fragments = bytes_to_texts(data, splits).dictionary_encode()
        ids, offsets = texts_to_bytes(
            self._recall(fragments.dictionary).take(fragments.indices)
        )
        return [
            ids[a:b].tobytes()
            for a, b in pairwise(offsets[np.searchsorted(splits, bounds)])
        ]

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """Look up the token ids of distinct fragments, tokenizing and caching any misses."""
        while self._known.nbytes > _REMEMBERED_BYTES:
            # Evict the newest entries, since frequent fragments tend to be cached first.
            self._known = self._known.slice(0, len(self._known) * 3 // 4)
        entries = self._known.filter(pc.is_in(self._known["fragment"], fragments))
        misses = fragments.filter(pc.invert(pc.is_in(fragments, entries["fragment"])))
        is_word = pc.match_substring_regex(misses, _SPACED_WORD_PATTERN)
        new_entries = [
            _tokenize_fragments(misses.filter(is_word), self._tokenize_words),
            _tokenize_fragments(misses.filter(pc.invert(is_word)), self._tokenize_each),
        ]
        self._known = pa.concat_tables([self._known, *filter(len, new_entries)])
        entries = pa.concat_tables([entries, *new_entries])
        return (
            entries["ids"]
            .combine_chunks()
            .take(pc.index_in(fragments, entries["fragment"]))
        )


class DocumentEncoder(FragmentEncoder):
    """Encodes full texts without special tokens and appends `eos_id` to each.

    The tokenizer file is read at construction, so executors do not need a copy. If fragment-level
    encoding changes the ids of a probe text, for example because the tokenizer marks the start of
    its input, the encoder falls back to tokenizing full texts.
    """

    def __init__(self, tokenizer_path: str, eos_id: int):
        self._definition = Path(tokenizer_path).read_text("utf-8")
        super().__init__(
            max(eos_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        )
        self._end = np.array([eos_id], self.dtype).tobytes()
        self._tokenizer: Tokenizer | None = None
        ids_from_fragments = self._from_fragments(pa.array([PROBE_TEXT]))
        self._by_fragment = ids_from_fragments == self._tokenize_each([PROBE_TEXT])

    def __getstate__(self) -> dict:
        return vars(self) | {"_tokenizer": None}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if self._by_fragment:
            encoded = self._from_fragments(texts)
        else:
            encoded = self._tokenize_each(texts.to_pylist())
        return [np.frombuffer(ids + self._end, self.dtype) for ids in encoded]

    def _tokenize_words(self, words: list[str]) -> list[bytes]:
        """Tokenize the words as one string, which is twice as fast, then split by token offsets."""
        encoding = self._loaded().encode("".join(words), add_special_tokens=False)
        ids = array(self.dtype.char, encoding.ids)
        token_ends = [end for _, end in encoding.offsets]
        splits = [
            0,
            *(bisect_right(token_ends, end) for end in accumulate(map(len, words))),
        ]
        return [ids[start:stop].tobytes() for start, stop in pairwise(splits)]

    def _tokenize_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._loaded().encode_batch_fast(texts, add_special_tokens=False)
        return [
            array(self.dtype.char, encoding.ids).tobytes() for encoding in encodings
        ]

    def _loaded(self) -> Tokenizer:
        if self._tokenizer is None:
            # Disable tokenizer parallelism by default, since Spark already runs a task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer
