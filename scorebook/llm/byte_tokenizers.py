"""Tokenizers that map each token to its bytes, so that two tokenizations can be aligned."""

import os
from abc import abstractmethod
from array import array
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scorebook.llm.texts import bytes_to_texts, texts_to_bytes
from scorebook.llm.tokens import PROBE_TEXT, FragmentEncoder, find_fragment_starts

_SPACE_MARK = "\u2581"


class TokenRuns(NamedTuple):
    """Concatenated token `ids` of several texts. `bounds` holds start offsets, then the total."""

    ids: np.ndarray
    bounds: np.ndarray

    def only(self, mask: np.ndarray) -> "TokenRuns":
        """Keep the tokens of the texts selected by `mask`, leaving the other texts empty."""
        lengths = np.diff(self.bounds)
        bounds = np.append(0, np.cumsum(lengths * mask))
        return TokenRuns(self.ids[np.repeat(mask, lengths)], bounds)


class ByteTokenizer(FragmentEncoder):
    """A tokenizer with an id-to-bytes mapping. It adds no special tokens or prefix space.

    The vocabulary file is read at construction time, so executors do not need a copy of it.
    """

    def __init__(self, token_bytes: list[bytes]):
        super().__init__(len(token_bytes) - 1)
        self.token_bytes = pa.array(token_bytes, pa.large_binary())
        self.token_lengths = np.fromiter(map(len, token_bytes), np.int32)
        self._by_fragment = self._splits_into_words()

    def __len__(self) -> int:
        return len(self.token_bytes)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_model"}

    def encode(self, texts: pa.Array) -> TokenRuns:
        """Tokenize a batch of complete texts."""
        if self._by_fragment:
            encoded = self._from_fragments(texts)
        else:
            encoded = self._tokenize_each(texts.to_pylist())
        bounds = np.cumsum([0, *map(len, encoded)]) // self.dtype.itemsize
        return TokenRuns(np.frombuffer(b"".join(encoded), self.dtype), bounds)

    def decode(self, tokens: TokenRuns) -> pa.Array:
        """Return the concatenated token bytes for each text."""
        data, offsets = texts_to_bytes(self.token_bytes.take(tokens.ids))
        return bytes_to_texts(data, offsets[tokens.bounds]).view(pa.large_binary())

    @abstractmethod
    def _splits_into_words(self) -> bool:
        """Return whether tokenizing fragments separately matches tokenizing the whole text."""


class ByteLevelTokenizer(ByteTokenizer):
    """A byte-level tokenizer backed by `tokenizers`. Special tokens are encoded as plain text."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        vocab = map(self._model.id_to_token, range(self._model.get_vocab_size()))
        alphabet = _byte_level_alphabet()
        super().__init__(
            [
                b"".join(alphabet.get(char, char.encode()) for char in token)
                for token in vocab
            ]
        )

    @cached_property
    def _model(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = Tokenizer.from_str(self._definition)
        model.no_truncation()
        model.no_padding()
        model.encode_special_tokens = True
        return model

    def _tokenize_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._model.encode_batch_fast(texts, add_special_tokens=False)
        return [
            array(self.dtype.char, encoding.ids).tobytes() for encoding in encodings
        ]

    def _splits_into_words(self) -> bool:
        return self._from_fragments(pa.array([PROBE_TEXT])) == self._tokenize_each(
            [PROBE_TEXT]
        )


class SentencePieceTokenizer(ByteTokenizer):
    """A SentencePiece tokenizer. U+2581 maps to a space and `<0xHH>` to the corresponding byte."""

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()
        super().__init__(
            [self._bytes_of(token_id) for token_id in range(len(self._model))]
        )

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_MARK, " ").encode()

    def _tokenize_each(self, texts: list[str]) -> list[bytes]:
        # SentencePiece adds a dummy prefix space. A newline stops it from merging with the text.
        prefix_length = len(self._model.encode("\n"))
        encoded = self._model.encode(["\n" + text for text in texts], num_threads=1)
        return [
            array(self.dtype.char, ids[prefix_length:]).tobytes() for ids in encoded
        ]

    def _splits_into_words(self) -> bool:
        pieces = self.token_bytes.filter(
            [not self._model.is_byte(n) for n in range(len(self))]
        )
        data, offsets = texts_to_bytes(pieces)
        if any(b"\n" in piece and len(piece) > 1 for piece in pieces.to_pylist()):
            raise ValueError(
                "models whose pieces reach across a line break are not supported"
            )
        return bool(np.isin(find_fragment_starts(data), offsets).all())


def load_byte_tokenizer(path: str) -> ByteTokenizer:
    """Load a tokenizer from a `tokenizers` JSON file or a SentencePiece model file."""
    return (
        ByteLevelTokenizer(path)
        if path.endswith(".json")
        else SentencePieceTokenizer(path)
    )


def _byte_level_alphabet() -> dict[str, bytes]:
    """Map each character of the byte-level alphabet to its byte.

    Visible Latin-1 characters map to themselves; other bytes use code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    code_points = [*printable, *range(256, 256 + len(remapped))]
    return {
        chr(code): bytes([byte])
        for code, byte in zip(code_points, printable + remapped)
    }
