"""Format-preserving pseudonymization of personal data (PII).

Each valid identifier is mapped through a keyed permutation of all valid values of its format.
The mapping is deterministic across documents and runs and has no collisions, so it needs no lookup table
and no shuffle. Anyone with the key can reverse it, so this is pseudonymization, not anonymization.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import with_derived
from tillhouse.llm.feistel import Feistel
from tillhouse.llm.identifiers import IDENTIFIER_TYPES
from tillhouse.llm.workers import make_arrow_udf

_CANDIDATE_PATTERN = re.compile(
    "|".join(
        f"(?P<{name}>{id_type.pattern})" for name, id_type in IDENTIFIER_TYPES.items()
    ),
    re.ASCII,
)
# Every identifier type contains one of these characters and never spans multiple lines.
_PREFILTER_PATTERN = re.compile("[0-9@]")

_RESULT_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize valid identifiers (see `IDENTIFIER_TYPES`) in `text`, and add `n_replaced` and `replaced_spans`.

    Each span holds a pseudonym's identifier type and half-open code point range in the output text. Existing columns
    with the same names are overwritten. Null and empty texts, and values that fail validation, are left unchanged.
    Rows are processed independently, so ids and duplicates have no effect. Texts are scanned in full at any length.
    """
    return _permute_values(docs, Feistel(key))


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Reverse `pseudonymize` by detecting pseudonyms with the same patterns and applying the inverse permutation.

    Formatting that a pseudonym could not preserve may differ from the original: the zero padding of a date,
    whether its month was abbreviated, or the case of an IPv6 address.
    """
    return _permute_values(docs, Feistel(key, inverse=True))


def _permute_values(docs: DataFrame, cipher: Feistel) -> DataFrame:
    rewrite_udf = make_arrow_udf(
        docs.sparkSession, partial(_rewrite_batch, cipher=cipher), _RESULT_SCHEMA
    )
    candidate_text = F.when(
        F.col("text").rlike(_PREFILTER_PATTERN.pattern), F.col("text")
    )
    return with_derived(
        docs,
        rewrite_udf(candidate_text),
        lambda result: {
            "text": F.coalesce(result["text"], F.col("text")),
            "n_replaced": F.size(result["spans"]).cast("long"),
            "replaced_spans": result["spans"],
        },
    )


def _rewrite_batch(texts: pa.Array, cipher: Feistel) -> pa.Array:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    results = [
        rewrite_text(text, cipher) if text else (None, []) for text in texts.to_pylist()
    ]
    return pa.array(
        results, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
    )


def rewrite_text(text: str, cipher: Feistel) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with valid identifiers replaced, and each replacement's (kind, start, end) in the output."""
    parts, spans = [], []
    input_pos = output_pos = 0
    for match, pseudonym in _find_valid_values(text, cipher):
        start = output_pos + match.start() - input_pos
        parts += text[input_pos : match.start()], pseudonym
        input_pos = match.end()
        output_pos = start + len(pseudonym)
        spans.append((match.lastgroup, start, output_pos))
    return "".join(parts) + text[input_pos:], spans


def _find_valid_values(text: str, cipher: Feistel) -> Iterator[tuple[re.Match, str]]:
    line_end = 0
    while prefilter_match := _PREFILTER_PATTERN.search(text, line_end):
        pos = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.end()) + 1 or len(text)
        while match := _CANDIDATE_PATTERN.search(text, pos, line_end):
            if pseudonym := IDENTIFIER_TYPES[match.lastgroup].replace(match[0], cipher):
                yield match, pseudonym
            # An invalid candidate may overlap a valid one, e.g. when a year precedes a card number.
            pos = match.end() if pseudonym else match.start() + 1
