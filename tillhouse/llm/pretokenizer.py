"""The steps in a tokenizer file that precede BPE merging: added tokens, normalization and pre-tokenization."""

from __future__ import annotations

import json
import re
from functools import cached_property

import regex
from tokenizers import Tokenizer

# Split patterns for byte-level pre-tokenizers and for vocabularies with end-of-word suffixes.
# Neither lets a pre-token extend from a visible character into the whitespace after it.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_COMPOSE = {"type": "NFC"}
_LOWER_CASE = {"type": "Lowercase"}

# Characters up to U+024F, below the combining marks, are already NFC; all Unicode versions agree on class and case.
_NON_LATIN = re.compile(r"[^\x00-\u024f]")


def _build_byte_alphabet() -> str:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    fallback_chars = map(chr, range(0x100, 0x200))
    return "".join(
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(fallback_chars)
        for byte in range(256)
    )


BYTE_CHARACTERS = _build_byte_alphabet()
_TO_LATIN_1 = {ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)}


def bytes_of(written: str) -> bytes:
    """Convert a byte-level vocabulary string to the raw bytes it represents."""
    return written.translate(_TO_LATIN_1).encode("latin-1")


def _get_steps(section: dict | None, steps_key: str) -> list[dict]:
    return [] if section is None else section.get(steps_key, [section])


class Pretokenizer:
    """Splits text into pre-tokens, within which BPE merges apply. Unsupported steps raise ValueError."""

    def __init__(self, config: dict):
        normalizers = _get_steps(config["normalizer"], "normalizers")
        *splits, last_step = _get_steps(config["pre_tokenizer"], "pretokenizers") or [
            {"type": None}
        ]
        expected_splits = [] if last_step.get("use_regex") else [_WORD_SPLIT]
        if (
            last_step["type"] != "ByteLevel"
            or last_step["add_prefix_space"]
            or splits != expected_splits
        ):
            raise ValueError(
                "only byte-level pre-tokenizers with one of the two usual patterns are supported"
            )
        # Collapsing whitespace needs no separate step when the split drops it anyway.
        supported = (
            [_COMPOSE, _LOWER_CASE, _COLLAPSE_SPACES]
            if splits
            else [_COMPOSE, _LOWER_CASE]
        )
        if any(step not in supported for step in normalizers):
            raise ValueError(f"unsupported normalizer: {normalizers}")
        added_tokens = config["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("added tokens must be matched exactly as they are written")

        self.added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pattern = regex.compile(WORD_PATTERN if splits else BYTE_LEVEL_PATTERN)
        self._lowers = _LOWER_CASE in normalizers
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._steps_alone = json.dumps(
            {**config, "model": empty_model, "added_tokens": []}
        )

    def segments(self, text: str) -> list[str]:
        """Split the text before and after each added token."""
        return self._added_pattern.split(text)

    def pieces(self, text: str) -> list[str]:
        """Return the normalized pre-tokens of a text that contains no added tokens."""
        if text.isascii() or not _NON_LATIN.search(text):
            return self._pattern.findall(text.lower() if self._lowers else text)
        # Fall back to `tokenizers`: the Unicode version matters here, and Python's differs from the library's.
        if self._library.normalizer:
            text = self._library.normalizer.normalize_str(text)
        return [
            bytes_of(piece).decode()
            for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._steps_alone)
