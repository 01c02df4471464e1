"""Speculative byte-level BPE: tokenize each word greedily, verify the result, and fall back to merging if it is invalid.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in isolation,
yields the same two tokens (Berglund and van der Merwe 2023). This check is vectorized across all pairs.
"""

import heapq
import json
import os
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from highseason.llm import pretokenizer
from highseason.llm.words import chunked_udf, lengths_to_offsets

# Bytes that map to their own code point in a vocabulary file. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_NO_MERGE_RANK = 1 << 30
# Each distinct word is encoded once per chunk, so large chunks reduce repeated work.
_CHUNK_BYTES = 3 << 20
# Maximum word length in bytes for the vectorized path. Greedy tokenization is rarely correct for longer words.
_SHORT_WORD_LENGTH = 48


def encode(text: Column | str, vocabulary: "Vocabulary") -> Column:
    """Encode the full text as token IDs (empty for null). Special tokens are recognized but never added."""
    return chunked_udf(vocabulary.encode, _TOKEN_IDS_TYPE, _CHUNK_BYTES)(text)


def decode(ids: Column | str, vocabulary: "Vocabulary") -> Column:
    """Decode token IDs to text (empty for null). Null and unknown IDs are skipped; invalid UTF-8 becomes U+FFFD."""
    return chunked_udf(vocabulary.decode, pa.string())(ids)


def round_trip(text: Column | str, vocabulary: "Vocabulary") -> Column:
    """Encode and decode text in one UDF, returning `ids` and `decoded`. Separate UDFs would need two Python workers."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [ids := vocabulary.encode(texts), vocabulary.decode(ids)],
            ["ids", "decoded"],
        )

    return chunked_udf(
        encode_and_decode,
        pa.struct([("ids", _TOKEN_IDS_TYPE), ("decoded", pa.string())]),
        _CHUNK_BYTES,
    )(text)


class Vocabulary:
    """A byte-level BPE vocabulary in the `tokenizers` JSON format. Its size does not depend on the corpus.

    `path` defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`. Executors do not need access to the file.
    """

    def __init__(self, path: str | None = None):
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
            encoding="utf-8",
        ) as file:
            config = json.load(file)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        codepoint_to_byte = dict(enumerate(non_printable_bytes, 0x100))
        id_to_bytes = {
            token_id: token.translate(codepoint_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }

        self._special = {
            added_token["content"].encode(): added_token["id"]
            for added_token in config["added_tokens"]
        }
        id_to_bytes |= {
            token_id: token_bytes for token_bytes, token_id in self._special.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )
        byte_to_id = {
            token_bytes[0]: token_id
            for token_id, token_bytes in id_to_bytes.items()
            if len(token_bytes) == 1
        }
        self._of_byte = np.array([byte_to_id[byte] for byte in range(256)])

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        left, right, merged_ids = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        ).T.copy()
        self._merges = pd.Index(left << 32 | right)
        self._made = merged_ids
        self._rank_of = dict(zip(self._merges.tolist(), range(len(merged_ids))))
        self._left, self._right, self._born = np.full((3, len(self.spellings)), -1)
        self._left[merged_ids], self._right[merged_ids], self._born[merged_ids] = (
            left,
            right,
            np.arange(len(merged_ids)),
        )
        is_ordered = (
            np.maximum(self._born[left], self._born[right]) < self._born[merged_ids]
        )
        if (
            len(np.unique(merged_ids)) < len(merged_ids)
            or not (
                is_ordered & self.compatible(left, right, self._born[merged_ids])
            ).all()
        ):
            raise ValueError(
                "the merges are not those of a trained BPE, where each token is made in one way"
            )

        # Build a trie over the token bytes. A node's ID is the index of its incoming edge, and the root is -1.
        bytes_to_id = {
            id_to_bytes[token_id]: token_id
            for token_id in [
                *byte_to_id.values(),
                *merged_ids.tolist(),
                *self._special.values(),
            ]
        }
        prefixes = list(
            {
                token_bytes[:end]
                for token_bytes in bytes_to_id
                for end in range(1, len(token_bytes) + 1)
            }
        )
        prefix_to_node = {b"": -1} | {
            prefix: node for node, prefix in enumerate(prefixes)
        }
        self._edges = pd.Index(
            [prefix_to_node[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes]
        )
        self._token_at = np.array(
            [bytes_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = pretokenizer.pretokenize(texts, self._special)
        words = words.dictionary_encode()
        ids_per_word = self.encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets), ids_per_word.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        ).fill_null(b"")
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = pc.binary_join(pa.LargeListArray.from_arrays(offsets, token_bytes), b"")
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token IDs, using a buffer with one slot per input byte. Unused slots hold -1."""
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1]
        ends = offsets[1:]
        token_buffer = np.full(offsets[-1], -1)
        self._guess(
            data,
            starts[lengths <= _SHORT_WORD_LENGTH],
            ends[lengths <= _SHORT_WORD_LENGTH],
            token_buffer,
        )

        byte_to_word = np.repeat(np.arange(len(words)), lengths)
        tokens = token_buffer[token_buffer >= 0]
        token_to_word = byte_to_word[token_buffer >= 0]
        pair_starts = np.flatnonzero(token_to_word[:-1] == token_to_word[1:])
        needs_fallback = np.zeros(len(words), bool)
        needs_fallback[
            token_to_word[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True

        token_buffer[needs_fallback[byte_to_word]] = -1
        self._merge_side_by_side(
            data, starts[needs_fallback], lengths[needs_fallback], token_buffer
        )
        for start, end in zip(
            starts[lengths > _SHORT_WORD_LENGTH], ends[lengths > _SHORT_WORD_LENGTH]
        ):
            word_tokens = self.merged(data[start:end].tobytes())
            token_buffer[start : start + len(word_tokens)] = word_tokens
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_buffer >= 0)[offsets],
            token_buffer[token_buffer >= 0].astype(np.int32),
        )

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return True for each token pair whose boundary is not crossed by any merge with a rank below `rank_limit`.

        Undoing the merges that produced the two tokens, in reverse order, yields every pair that was adjacent at
        the boundary and the rank up to which it stayed adjacent. For equal ranks, the leftmost merge applies first.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            is_unresolved = ~crosses_boundary & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            pending = pending[is_unresolved]
            left = left[is_unresolved]
            right = right[is_unresolved]
            undo_left = self._born[left] > self._born[right]
            rank_limit = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merged(self, word: bytes) -> list[int]:
        """Encode one word with standard BPE, using a heap of candidate merges to handle long words efficiently."""
        tokens = [*self._of_byte[list(word)].tolist(), -1]
        get_rank = self._rank_of.get
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        merge_heap = [
            (get_rank(a << 32 | b, _NO_MERGE_RANK), pos)
            for pos, (a, b) in enumerate(pairwise(tokens))
        ]
        heapq.heapify(merge_heap)
        while merge_heap and merge_heap[0][0] != _NO_MERGE_RANK:
            rank, pos = heapq.heappop(merge_heap)
            if get_rank(tokens[pos] << 32 | tokens[next_pos[pos]]) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._made[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left_pos, right_pos in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (
                    rank := get_rank(tokens[left_pos] << 32 | tokens[right_pos])
                ) is not None:
                    heapq.heappush(merge_heap, (rank, left_pos))
        return [token for token in tokens if token >= 0]

    def _guess(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        token_buffer: np.ndarray,
    ) -> None:
        """Tokenize each word by greedy longest-prefix matching, writing the IDs to `token_buffer`."""
        while len(starts):
            active_words = np.arange(len(starts))
            positions = starts
            nodes = np.full(len(starts), -1)
            match_ends = starts.copy()
            while len(active_words):
                nodes = self._edges.get_indexer(nodes << 8 | data[positions])
                positions = positions + 1
                matches = np.flatnonzero((nodes >= 0) & (self._token_at[nodes] >= 0))
                (
                    token_buffer[starts[active_words[matches]]],
                    match_ends[active_words[matches]],
                ) = (self._token_at[nodes[matches]], positions[matches])
                remaining = np.flatnonzero(
                    (nodes >= 0) & (positions < ends[active_words])
                )
                active_words = active_words[remaining]
                positions = positions[remaining]
                nodes = nodes[remaining]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]

    def _merge_side_by_side(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        token_buffer: np.ndarray,
    ) -> None:
        """Run vectorized BPE on a matrix with one word per row.

        Each merge step removes one column. Shorter words are added once the matrix width matches their length.
        """
        row_starts, token_matrix = starts[:0], np.zeros(
            (0, lengths.max(initial=0)), np.int64
        )
        for width in range(token_matrix.shape[1], 1, -1):
            new_starts = starts[lengths == width]
            row_starts, token_matrix = (
                np.r_[row_starts, new_starts],
                np.r_[
                    token_matrix,
                    self._of_byte[data[new_starts[:, None] + np.arange(width)]],
                ],
            )
            ranks = self._ranks(token_matrix[:, :-1], token_matrix[:, 1:])
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            token_buffer[
                row_starts[min_ranks == _NO_MERGE_RANK, None] + np.arange(width)
            ] = token_matrix[min_ranks == _NO_MERGE_RANK]
            row_starts, token_matrix, merge_pos, min_ranks = (
                values[min_ranks != _NO_MERGE_RANK]
                for values in (row_starts, token_matrix, merge_pos, min_ranks)
            )
            token_matrix[np.arange(len(merge_pos)), merge_pos] = self._made[min_ranks]
            token_matrix = token_matrix[
                np.arange(width) != merge_pos[:, None] + 1
            ].reshape(-1, width - 1)
        token_buffer[row_starts] = token_matrix.ravel()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._merges.get_indexer((left << 32 | right).ravel())
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks).reshape(left.shape)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pretokenizer_config = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pretokenizer_config.get("add_prefix_space")
        or not pretokenizer_config.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            added_token[name]
            for added_token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pretokenizer_config.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only a byte-level BPE without a normaliser or further options is supported"
        )
