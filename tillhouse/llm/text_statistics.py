"""Document-level features that distinguish prose from low-quality text in any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tillhouse.llm import arrays

# Each class yields one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>@^~=+_\\/{}[]",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_SENTENCE_ENDS = list(b'.!?"')

FEATURE_NAMES = (
    *BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "capitalised_words",
    "words_ending_in_a_capital",
    "sentence_ends",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_word_triples",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
)


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text, in `FEATURE_NAMES` column order. Null or empty texts give zeros."""
    words = arrays.WordBatch(texts)
    features = (
        _byte_class_ratios(words)
        | _word_features(words)
        | _repetition_features(words)
        | _line_features(words)
    )
    return np.column_stack([features[name] for name in FEATURE_NAMES]).astype(
        np.float32
    )


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(arrays.lengths_to_offsets(values)[bounds])


def _byte_class_ratios(words: arrays.WordBatch) -> dict[str, np.ndarray]:
    spans = zip(words.text_bounds[:-1], words.text_bounds[1:])
    byte_counts = np.array(
        [np.bincount(words.data[start:end], minlength=256) for start, end in spans]
    ).reshape(-1, 256)
    text_sizes = np.diff(words.text_bounds)
    return {
        name: byte_counts[:, list(class_bytes)].sum(axis=1) / text_sizes
        for name, class_bytes in BYTE_CLASSES.items()
    }


def _word_features(words: arrays.WordBatch) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]
    uppercase_bytes = list(BYTE_CLASSES["upper_case"])
    per_word_features = {
        "word_length": lengths,
        "short_words": lengths <= 3,
        "long_words": lengths > 20,
        "capitalised_words": np.isin(first_bytes, uppercase_bytes),
        "words_ending_in_a_capital": np.isin(last_bytes, uppercase_bytes),
        "sentence_ends": np.isin(last_bytes, _SENTENCE_ENDS),
    }
    means = {
        name: _segment_sums(values, words.bounds) / np.maximum(words.counts, 1)
        for name, values in per_word_features.items()
    }
    return {"words": words.counts, **means}


def _count_values_per_text(
    text_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and frequency of each distinct (text index, 32-bit value) pair."""
    pairs = np.sort(text_idx << 32 | values)
    starts, frequencies = arrays.find_runs(pairs)
    return pairs[starts] >> 32, frequencies


def _repetition_features(words: arrays.WordBatch) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    word_counts = np.maximum(words.counts, 1)
    _, word_ids = arrays.distinct(words.strings())
    text_idx, frequencies = _count_values_per_text(words.text_of, word_ids)
    max_frequencies = np.zeros(n_texts, np.int64)
    np.maximum.at(max_frequencies, text_idx, frequencies)
    bigram_starts = words.window_starts(2)
    trigram_starts = words.window_starts(3)
    repeat_starts = bigram_starts[
        word_ids[bigram_starts] == word_ids[bigram_starts + 1]
    ]
    _, prefix_ids = np.unique(
        word_ids[trigram_starts].astype(np.int64) << 32 | word_ids[trigram_starts + 1],
        return_inverse=True,
    )
    _, trigram_ids = np.unique(
        prefix_ids << 32 | word_ids[trigram_starts + 2], return_inverse=True
    )
    trigram_text_idx, _ = _count_values_per_text(
        words.text_of[trigram_starts], trigram_ids
    )
    return {
        "distinct_words": np.bincount(text_idx, minlength=n_texts) / word_counts,
        "commonest_word": max_frequencies / word_counts,
        "doubled_words": np.bincount(words.text_of[repeat_starts], minlength=n_texts)
        / word_counts,
        "distinct_word_triples": np.bincount(trigram_text_idx, minlength=n_texts)
        / np.maximum(words.counts - 2, 1),
    }


def _line_features(words: arrays.WordBatch) -> dict[str, np.ndarray]:
    """Compute line-based features for each text, ignoring blank lines."""
    n_texts = len(words.counts)
    line_ends = np.flatnonzero(words.data == 0x0A) + 1
    _, line_ids = arrays.distinct(
        arrays.pack_binary(words.data, np.diff(line_ends, prepend=0))
    )
    cumulative_words = np.searchsorted(words.starts, line_ends)
    has_words = np.diff(cumulative_words, prepend=0) > 0
    last_word_idx = cumulative_words[has_words] - 1
    text_idx = words.text_of[last_word_idx]
    line_counts = np.maximum(np.bincount(text_idx, minlength=n_texts), 1)
    ends_sentence = np.isin(words.data[words.ends[last_word_idx] - 1], _SENTENCE_ENDS)
    return {
        "words_per_line": words.counts / line_counts,
        "distinct_lines": np.bincount(
            _count_values_per_text(text_idx, line_ids[has_words])[0], minlength=n_texts
        )
        / line_counts,
        "finished_lines": np.bincount(text_idx[ends_sentence], minlength=n_texts)
        / line_counts,
    }
