"""Batched byte-pair encoding (BPE) that splits text at forced token boundaries.

Two adjacent bytes that never appear next to each other in a vocabulary token can never be merged, regardless of
context. Splitting at these positions and at pre-tokenizer boundaries yields short fragments that can be tokenized
independently. Each batch's fragments are deduplicated, then encoded together in vectorized merge steps.
"""

from __future__ import annotations

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import arrays
from tillhouse.llm.pretokenizer import BYTE_CHARACTERS, Pretokenizer, bytes_of

# A symbol is a byte value, plus this offset if it ends a piece and the vocabulary uses an end-of-word suffix.
_WORD_END = 256
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """A byte-level BPE model with an optional end-of-word suffix, loaded from a `tokenizers` JSON file."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        decoder = config["decoder"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain BPE models are supported")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"unsupported decoder: {decoder['type']}")
        self._pretokenizer = Pretokenizer(config)
        added_tokens = self._pretokenizer.added
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""

        self._word_end = _WORD_END if suffix else 0
        self._symbol_ids = np.array(
            [vocab[byte + end] for end in ("", suffix) for byte in BYTE_CHARACTERS],
            np.int32,
        )
        self._joinable = _build_adjacency_matrix(
            [token for token in vocab if token not in added_tokens], suffix
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._pairs = pa.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], pa.int64()
        )

        id_to_token = {
            token_id: token
            for token, token_id in chain(vocab.items(), added_tokens.items())
        }
        to_bytes = bytes_of if decoder else str.encode
        tokens = (
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        )
        self._spellings = pa.array(
            [
                token.encode() if token in added_tokens else to_bytes(token)
                for token in tokens
            ]
        )
        self._separator = b"" if decoder else b" "

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Null texts yield an empty list."""
        segments = [
            self._pretokenizer.segments(text or "") for text in texts.to_pylist()
        ]
        words, word_counts = _split_on_whitespace(
            pa.array(chain.from_iterable(segments), pa.string())
        )
        unique_words, word_indices = arrays.distinct(words)
        segment_tokens = _concat_lists(
            self._encode_words(unique_words).take(word_indices), word_counts
        )
        return _concat_lists(
            segment_tokens, np.fromiter(map(len, segments), np.int64, len(segments))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. If no decoder is configured, join the raw tokens with spaces."""
        tokens = arrays.make_list_array(
            self._spellings.take(ids.flatten()), arrays.list_lengths(ids)
        )
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.string())
        pieces = pa.array(
            map(self._pretokenizer.pieces, words.to_numpy(zero_copy_only=False)),
            pa.list_(pa.string()),
        )
        fragments, fragment_counts = self.fragments(pieces.flatten())
        unique_fragments, fragment_indices = arrays.distinct(fragments)
        piece_tokens = _concat_lists(
            self._merge(unique_fragments).take(fragment_indices), fragment_counts
        )
        word_tokens = _concat_lists(piece_tokens, arrays.list_lengths(pieces))

        added_tokens = self._pretokenizer.added
        added_indices = arrays.index_in(
            words, pa.array(list(added_tokens), pa.string())
        )
        lookup = pa.concat_arrays(
            [
                word_tokens,
                pa.array([[id_] for id_ in added_tokens.values()], word_tokens.type),
            ]
        )
        return lookup.take(
            np.where(
                added_indices < 0, np.arange(len(words)), len(words) + added_indices
            )
        )

    def fragments(self, pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split pieces at forced boundaries. Return the fragments as packed 16-bit symbols and the count per piece."""
        data, lengths = arrays.unpack_binary(pieces)
        offsets = arrays.lengths_to_offsets(lengths)
        symbols = data.astype(np.uint16)
        symbols[offsets[1:] - 1] += self._word_end
        return _split_at_boundaries(
            symbols, ~self._joinable[symbols[:-1], symbols[1:]], offsets
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = arrays.index_in(
            pa.array(left.astype(np.int64) << 32 | right), self._pairs
        )
        return np.where(pair_indices < 0, _NO_MERGE, pair_indices)

    def _merge(self, fragments: pa.Array) -> pa.ListArray:
        """Apply BPE merges. Each iteration merges all occurrences of the lowest-rank pair in each active fragment."""
        symbols, lengths = arrays.unpack_binary(fragments, np.uint16)
        ids = self._symbol_ids[symbols]
        active = np.arange(len(lengths))
        ranks = self._ranks(ids, np.roll(ids, -1))
        finished = [(active[:0], lengths[:0], ids[:0])]
        while len(active):
            offsets = arrays.lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            done_mask = min_ranks == _NO_MERGE
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE
            finished.append((active[done_mask], lengths[done_mask], ids[~keep_mask]))

            merge_indices = np.flatnonzero((ranks == target_ranks) & keep_mask)
            # Pairs overlap in a run of identical tokens, so merge every other pair, starting from the left.
            _, run_lengths = arrays.find_runs(
                merge_indices - np.arange(len(merge_indices))
            )
            merge_indices = merge_indices[
                arrays.ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
            ]
            ids[merge_indices], keep_mask[merge_indices + 1] = (
                self._merged[ranks[merge_indices]],
                False,
            )
            ranks[merge_indices] = -1
            active = active[~done_mask]
            lengths = (lengths - np.diff(np.searchsorted(merge_indices, offsets)))[
                ~done_mask
            ]
            ids, ranks = ids[keep_mask], ranks[keep_mask]
            stale_indices = np.flatnonzero((ranks[:-1] < 0) | (ranks[1:] < 0))
            ranks[stale_indices] = self._ranks(
                ids[stale_indices], ids[stale_indices + 1]
            )
        fragment_indices, lengths, ids = map(np.concatenate, zip(*finished))
        return arrays.make_list_array(ids, lengths).take(
            np.argsort(fragment_indices, kind="stable")
        )


def _build_adjacency_matrix(tokens: list[str], suffix: str) -> np.ndarray:
    """Build a boolean matrix where `[a, b]` is true if symbol `b` directly follows `a` in any token."""
    pairs = set()
    for token in tokens:
        ends_word = suffix and token.endswith(suffix) and token != suffix
        symbols = list(bytes_of(token.removesuffix(suffix) if ends_word else token))
        symbols[-1] += _WORD_END if ends_word else 0
        pairs.update(zip(symbols, symbols[1:]))
    adjacency = np.zeros((2 * _WORD_END, 2 * _WORD_END), bool)
    adjacency[tuple(zip(*pairs))] = True
    return adjacency


def _split_on_whitespace(segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split segments where whitespace follows a visible character. No pre-tokenizer piece spans such a boundary."""
    data, lengths = arrays.unpack_binary(segments)
    prev = data[:-1]
    # Match visible ASCII, or the second UTF-8 byte of U+00C0 to U+07FF, a range that contains no whitespace.
    lead = np.roll(prev, 1)
    is_visible = ((prev > 0x20) & (prev < 0x7F)) | (
        (prev >= 0x80) & (lead >= 0xC3) & (lead <= 0xDF)
    )
    return _split_at_boundaries(
        data, is_visible & arrays.is_space(data[1:]), arrays.lengths_to_offsets(lengths)
    )


def _split_at_boundaries(
    data: np.ndarray, split_mask: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split at `offsets` and after elements flagged in `split_mask`. Return the parts and the count per input range."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.pack_binary(data, np.diff(boundaries)), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate groups of consecutive lists, with group sizes given by `counts`."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(arrays.lengths_to_offsets(counts)), lists.values
    )
