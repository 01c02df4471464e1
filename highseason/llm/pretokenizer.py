r"""Pre-tokenization for byte-level BPE: split texts into words that are encoded independently.

The words are the matches of this regex, computed with vectorized comparisons of adjacent bytes' character classes:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection, Iterable

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from highseason.llm.words import lengths_to_offsets

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# One sample character per class: whitespace, letter, digit and other.
_CHAR_CLASSES = "\ta0="
_SPACE_CLASS = 0


def pretokenize(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 words of all texts and the index of each text's first word. A special token is one word."""
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    utf8_texts = [text.decode(errors="replace").encode() for text in raw_texts]
    joined = b"".join(utf8_texts)
    offsets = lengths_to_offsets([len(text) for text in utf8_texts])
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or b"(?!)"
    )
    spans = [
        match.span()
        for start, end in zip(offsets, offsets[1:])
        for match in pattern.finditer(joined, start, end)
    ]

    is_hard_boundary = np.zeros(len(joined) + 1, bool)
    is_hard_boundary[offsets] = is_hard_boundary[np.array(spans, int)] = True
    is_word_start = _find_word_boundaries(joined, is_hard_boundary)
    for start, end in spans:
        is_word_start[start + 1 : end] = False
    word_offsets = np.flatnonzero(is_word_start)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ), np.searchsorted(word_offsets, offsets)


def _find_word_boundaries(text: bytes, is_hard_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a word starts. Words and lookaheads never cross a hard boundary."""
    data = np.frombuffer(text, np.uint8)
    classes = _classify_bytes(text)
    is_word_start = is_hard_boundary.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
    word_starts = (
        np.flatnonzero(
            (classes[:-1] == _SPACE_CLASS)
            & (classes[1:] != _SPACE_CLASS)
            & ~is_hard_boundary[1:-1]
        )
        + 1
    )
    last_space = word_starts - 1
    while (is_continuation_byte := data[last_space] >> 6 == 2).any():
        last_space -= is_continuation_byte
    is_word_start[last_space], is_word_start[word_starts] = True, data[
        last_space
    ] != ord(" ")

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_hard_boundary[positions + offset]]
            positions = positions[data[positions + offset] == letter]
        is_word_start[positions + 1], is_word_start[positions + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start


def _classify_bytes(text: bytes) -> np.ndarray:
    """Return the character class of the code point that each byte belongs to."""
    data = np.frombuffer(text, np.uint8)
    classes = np.frombuffer(
        text.translate(_classify_code_points(range(256))), np.uint8
    ).copy()
    non_ascii = data[data >= 0x80]
    code_points, inverse = np.unique(
        np.frombuffer(non_ascii.tobytes().decode().encode("utf-32-le"), "<u4"),
        return_inverse=True,
    )
    classes[data >= 0x80] = np.frombuffer(_classify_code_points(code_points), np.uint8)[
        inverse
    ][np.cumsum(non_ascii >= 0xC0) - 1]
    return classes


def _classify_code_points(code_points: Iterable[int]) -> bytes:
    """Classify code points with the reference `tokenizers` library, since Unicode versions differ on what is a letter."""
    split_words = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    return bytes(
        [len(split_words(sample + chr(code_point))) for sample in _CHAR_CLASSES].index(
            1
        )
        for code_point in code_points
    )
