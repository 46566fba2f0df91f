"""Parse a message into its original text and the blocks that appear to be quotes."""

import re
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import filterfalse, groupby, pairwise
from typing import NamedTuple

from xxhash import xxh64_digest

PASSAGE_WORDS = 4

# Captures the full line, its quote markers and its first alphanumeric character.
_LINE_PATTERN = re.compile(
    r"(?!\Z)(( {0,3}(?:>(?!=)[ \t]*)+)?(?:[^\w\n]|_)*(\w?)[^\n]*\n?)"
)
_ATTRIBUTION_PATTERN = re.compile(
    r".{0,160}(?:wrote|writes|schrieb.{0,80}|a écrit|escribió)\s?:"
)
# Kana and Chinese characters are written without spaces, so each counts as a word.
_CJK_RANGES = "぀-ヿ㐀-鿿"
_WORD_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
# Text without these characters has only ASCII word delimiters, so it can be split as bytes,
# which is several times faster than regex matching.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\x7FÀ-ÖØ-öø-ɏ]")
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_MIN_PASSAGE_PATTERN = re.compile(
    rf"[\W_]*(?:[^\W_]+[\W_]+){{{PASSAGE_WORDS - 1}}}[^\W_]"
)
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s|\n")
_FENCE, _PYTHON_PROMPT = "```", ">>> "


class Segment(NamedTuple):
    """A contiguous span of a message. `block` is the quote block number, or 0 for original text."""

    block: int
    text: str


class Block(NamedTuple):
    """A block's number, quote nesting depth and distinct passage hashes."""

    block: int
    depth: int
    hashes: list[int]


@dataclass(slots=True)
class _Line:
    depth: int
    text: str
    has_content: bool
    introduces: bool = False


def parse_message(text: str) -> tuple[list[Segment], list[Block]]:
    """Return segments that concatenate to exactly `text`, and the passage hashes of each block.

    A line's quote depth is its number of leading `>` markers, except in fenced code, before `=`, or
    in a run of Python prompts. A block is a paragraph at a single depth, including trailing blank
    lines and any preceding attribution line such as "On Monday, Kim wrote:".

    A passage is a four-word shingle, ignoring case, punctuation and line wrapping. Original text
    uses a sliding window, while a quoted block uses just enough passages to cover its words, so a
    quote matches wherever it was trimmed. A shorter block must match a whole line or sentence.
    """
    segments, blocks = [], []
    for depth, lines in _group_lines_into_blocks(_parse_lines(text)):
        if depth:
            quote = "".join([line.text for line in lines if line.has_content])
            blocks.append(
                Block(
                    len(blocks) + 1,
                    depth,
                    _hash_passages(_extract_quote_passages(quote)),
                )
            )
        segments.append(
            Segment(len(blocks) if depth else 0, "".join(line.text for line in lines))
        )
    original_text = "".join(segment.text for segment in segments if not segment.block)
    return segments, [
        Block(0, 0, _hash_passages(_extract_source_passages(original_text))),
        *blocks,
    ]


def _split_words(text: str) -> list[bytes]:
    text = text.casefold()
    if _NON_LATIN_PATTERN.search(text):
        text = " ".join(_WORD_PATTERN.findall(text))
    return text.encode().translate(_PUNCTUATION_TO_SPACE).split()


def _extract_quote_passages(quote: str) -> list[Sequence[bytes]]:
    words = _split_words(quote)
    non_overlapping = zip(
        *(words[offset::PASSAGE_WORDS] for offset in range(PASSAGE_WORDS))
    )
    return [*non_overlapping, words[-PASSAGE_WORDS:]]


def _extract_source_passages(text: str) -> list[Sequence[bytes]]:
    words = _split_words(text)
    spans = {*text.split("\n\n"), *text.split("\n"), *_SENTENCE_END_PATTERN.split(text)}
    short_passages = filter(
        None, map(_split_words, filterfalse(_MIN_PASSAGE_PATTERN.match, spans))
    )
    return [*zip(*(words[offset:] for offset in range(PASSAGE_WORDS))), *short_passages]


def _hash_passages(passages: list[Sequence[bytes]]) -> list[int]:
    distinct_passages = set(map(b" ".join, passages))
    return array("q", b"".join(map(xxh64_digest, distinct_passages))).tolist()


def _parse_lines(text: str) -> list[_Line]:
    lines, in_code = [], False
    for line, markers, first_alnum in _LINE_PATTERN.findall(text):
        depth = 0 if in_code else markers.count(">")
        lines.append(_Line(depth, line, bool(first_alnum if depth else line.strip())))
        if _FENCE in line:
            in_code ^= line.lstrip().startswith(_FENCE) and line.count(_FENCE) == 1
    if _PYTHON_PROMPT in text:
        _unquote_prompts(lines)
    _mark_attributions(lines)
    return lines


def _unquote_prompts(lines: list[_Line]) -> None:
    for line_group in [
        list(run) for _, run in groupby(lines, lambda line: line.depth > 0)
    ]:
        if all(line.text.lstrip().startswith(_PYTHON_PROMPT) for line in line_group):
            for line in line_group:
                line.depth, line.has_content = 0, True


def _mark_attributions(lines: list[_Line]) -> None:
    for line, next_line in pairwise([line for line in lines if line.has_content]):
        if line.depth < next_line.depth and _ATTRIBUTION_PATTERN.fullmatch(
            line.text.rstrip()
        ):
            line.has_content, line.introduces = False, True


def _group_lines_into_blocks(lines: list[_Line]) -> list[tuple[int, list[_Line]]]:
    """Return each block's depth and lines. Lines without content attach to an adjacent block."""
    depth, block_lines, leading_lines, after_break = 0, [], [], False
    blocks = [(depth, block_lines)]
    for line in lines:
        if line.has_content:
            if line.depth != depth or (depth and after_break):
                depth, block_lines = line.depth, []
                blocks.append((depth, block_lines))
            block_lines += [*leading_lines, line]
            leading_lines, after_break = [], False
        else:
            is_leading = leading_lines or line.introduces or (line.depth and not depth)
            (leading_lines if is_leading else block_lines).append(line)
            after_break = True
    return [
        (depth, block_lines)
        for depth, block_lines in [*blocks, (0, leading_lines)]
        if block_lines
    ]
