"""Working on texts inside a task: a megabyte of them at a time, as flat NumPy arrays."""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_CHUNK_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def _build_alphabet(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The bytes that words are made of. Everything beyond ASCII counts as a letter.
NON_WHITESPACE = _build_alphabet(WORD_PATTERN.encode())
ALPHANUMERIC = _build_alphabet(rb"[0-9A-Za-z\x80-\xFF]")


def chunked_udf(
    compute: Callable, result: pa.DataType, size: int = _CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function that calls `compute` with a chunk of each column's values. No value is ever cut."""

    def typed(values: pa.Array | Sequence) -> pa.Array:
        return (
            values.cast(result)
            if isinstance(values, pa.Array)
            else pa.array(values, result)
        )

    def by_chunk(*columns: pa.Array) -> pa.Array:
        parts = (
            [column[rows] for column in columns]
            for rows in iter_chunks(*columns, size=size)
        )
        return pa.concat_arrays([typed(compute(*part)) for part in parts])

    return arrow_udf(by_chunk, from_arrow_type(result))


def iter_chunks(*columns: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Runs of rows whose texts and lists have about `size` bytes or elements together."""
    sizes = np.ones(len(columns[0]), np.int64)
    for column in (column for column in columns if not pa.types.is_struct(column.type)):
        length = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        sizes += length(column).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // size, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*cuts.tolist(), len(sizes)]))


class Words:
    """The words of some texts. A null text has none, and `lower` affects only A to Z.

    Attributes:
        texts: Each text as UTF-8.
        data: All their bytes, with a line feed after each text; `offsets` says where each text begins.
        in_word: Whether a byte of `data` is part of a word.
        starts, ends, owner: For each word, where it lies in `data` and which text it is from.
        first, counts: For each text, the number of its first word and how many it has.
    """

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NON_WHITESPACE, lower: bool = False
    ):
        self.texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b"\n".join([*self.texts, b""])
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        self.offsets = lengths_to_offsets([len(text) + 1 for text in self.texts])
        self.in_word = np.frombuffer(joined.translate(alphabet), bool)
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(self.texts)), self.counts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """For each word its position among the distinct words, and those words."""
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self.data[self.in_word]),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()
        return words.indices.to_numpy(), words.dictionary

    def hashes(self) -> np.ndarray:
        codes, vocabulary = self.encoded()
        return hash_words(vocabulary)[codes]

    def fingerprints(self) -> np.ndarray:
        """Another hash of each word. It is quicker, as it takes all but very long words eight bytes at a time."""
        lengths = self.ends - self.starts
        pieces = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        first_piece = pieces[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(
            first_piece + lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )
        longer = np.flatnonzero(lengths > 8)
        for done in (8, 16, 24):
            left = lengths[longer] - done
            piece = pieces[self.starts[longer] + done] & _LOW_BYTE_MASKS.take(
                left, mode="clip"
            )
            hashes[longer], longer = mix64(hashes[longer] + piece), longer[left > 8]
        spans = map(slice, self.starts[longer], self.ends[longer])
        hashes[longer] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[span]) for span in spans), np.uint64
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which a run of `width` words of one text begins."""
        last = self.owner[width - 1 :]
        return np.flatnonzero(self.owner[: len(last)] == last)

    def per_text(
        self, owner: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count or sum things by the text they belong to."""
        return np.bincount(owner, weights, len(self.texts))

    def listed(self, owner: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
        """One list for each text, from values that are in the order of the texts."""
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self.per_text(owner)).astype(np.int32), values
        )

    def code_points(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Where runs of words begin and end in their own text, in code points, the end excluded."""
        continuing = np.flatnonzero(self.data >> 6 == 2)
        places = (self.offsets[self.owner[first]], self.starts[first], self.ends[last])
        origin, start, end = (at - np.searchsorted(continuing, at) for at in places)
        return (start - origin).tolist(), (end - origin).tolist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """So many consecutive numbers from each start."""
    before = lengths_to_offsets(lengths)
    return np.repeat(starts - before[:-1], lengths) + np.arange(before[-1])


def parent_indices(lists: pa.ListArray) -> np.ndarray:
    """For each element, the number of its list."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def as_bytes(rows: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """The bytes of consecutive runs of so many rows."""
    offsets = lengths_to_offsets(lengths) * rows.itemsize * math.prod(rows.shape[1:])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def from_bytes(values: pa.Array | pa.ChunkedArray, kind: np.dtype | type) -> np.ndarray:
    """The rows that `as_bytes` packed, one value after another. A null holds none."""
    values = (
        pa.chunked_array(values).cast(pa.large_binary()).fill_null(b"").combine_chunks()
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data[offsets[0] : offsets[-1]], kind)


def packed_parent_indices(
    values: pa.Array | pa.ChunkedArray, kind: np.dtype
) -> np.ndarray:
    """For each row that `from_bytes` gives, the number of its value."""
    return np.repeat(
        np.arange(len(values)),
        pc.binary_length(values).fill_null(0).to_numpy() // kind.itemsize,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64 (Steele, Lea and Flood 2014)."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def row_hashes(*columns: np.ndarray) -> np.ndarray:
    """A hash of each row of some columns of integers."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return differs


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` values. Each step joins two shorter runs, so wide ones cost little more."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return hashes


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Whether each position below `length` lies in one of the ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )
