"""Detect and redact secrets in text: keys in known formats and high-entropy credentials.

Values that appear in a credential context are scored by :mod:`tillworks.llm.guess_cost`. This catches
short passwords and passwords with punctuation, which the key patterns miss. Placeholders and common
words are excluded, the latter using a dictionary first built from the corpus itself.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillworks.llm.batches import map_texts, iter_slices, sanitize_text
from tillworks.llm.counts import collect_most_frequent
from tillworks.llm.guess_cost import MAX_PATTERN_LENGTH, GuessCostEstimator, total_bits
from tillworks.llm.words import split_unicode_words
from tillworks.workspace import columnar_copy

# About a million guesses.
MIN_ENTROPY_BITS = 20.0
DICTIONARY_SIZE = 30_000
MASK = "[SECRET]"


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret. The secret value is the last matched capture group."""

    kind: str
    pattern: str
    min_length: int = 1


CREDENTIAL_RULE = SecretRule(
    "credential",
    r"""(?i)(?:(?:pass(?:word|wd|phrase)|pwd|secret|token|credentials?"""
    r"""|(?:api|access|private|secret)[_-]?key)["']?[ \t]*(?::=|=>|[:=])[ \t]*"""
    r"""|pass(?:word|phrase) is:? +|--password +|authorization: *(?:bearer|basic) +)"""
    r"""(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"',;]*[^\s"',;.)]))"""
    r"""|://[^\s:/@]+:([^\s/@]+)@""",
)

# Rule order breaks ties between secrets with the same start offset.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        12,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]{14,})"),
    SecretRule("hex", r"([0-9a-f]{16,})"),
    CREDENTIAL_RULE,
)

# Matches variable references and placeholders, such as ${DB_PASSWORD} or <your key>.
_PLACEHOLDER_PATTERN = re.compile(
    r"\$?\{.*\}|\$[A-Z_]+|%\w+%|<.*>|\[.*\]|[a-z_.]+[(\[]"
)

_SECRETS_SCHEMA = (
    "array<struct<kind string, start bigint, end bigint, value_start bigint,"
    " bits double, patterns array<string>>>"
)


class Secret(NamedTuple):
    """A detected secret as a half-open span of code points.

    Known formats span the full match, so an assignment includes its keyword. The sensitive value runs
    from ``value_start`` to ``end``. Credentials span only the value, and also carry a guess cost and
    the matched patterns.
    """

    kind: str
    start: int
    end: int
    value_start: int
    bits: float | None = None
    patterns: list[str] | None = None


def find_secrets(
    docs: DataFrame,
    words: Sequence[str] | None = None,
    min_bits: float = MIN_ENTROPY_BITS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, as :class:`Secret` structs sorted by start offset.

    Matches of the same kind never overlap; matches of different kinds may. Credentials must score at
    least ``min_bits``, so pass 0 to include weak ones. ``words`` is the attacker's dictionary, most
    likely word first, and defaults to :func:`find_common_words` on ``docs``.

    Null and empty texts have no secrets; long texts and values are not truncated. Duplicate rows and
    rows with null ids are preserved. Empty input returns no rows.
    """
    estimator = GuessCostEstimator(find_common_words(docs) if words is None else words)
    arrow_type = to_arrow_type(DataType.fromDDL(_SECRETS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_scan(texts, estimator, min_bits), arrow_type)

    return docs.select(
        "doc_id",
        map_texts(scan_batch, _SECRETS_SCHEMA, sanitize_text()).alias("secrets"),
    )


def redact_secrets(
    docs: DataFrame,
    words: Sequence[str] | None = None,
    min_bits: float = MIN_ENTROPY_BITS,
) -> DataFrame:
    """Replace the values detected by :func:`find_secrets` with ``MASK``, merging overlapping spans.

    All rows are preserved. Rows without secrets, including those with null text, are unchanged. For
    redacted rows, ``n_chars`` is recomputed if it exists as an int or bigint column.
    """
    estimator = GuessCostEstimator(find_common_words(docs) if words is None else words)

    def redact_batch(texts: pa.Array) -> pa.Array:
        secrets_by_row = _scan(texts, estimator, min_bits)
        redacted_texts = [
            _mask_secrets(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, secrets_by_row)
        ]
        return pa.array(redacted_texts, pa.string())

    updates = {"text": col("redacted"), "n_chars": length("redacted")}
    row = col("row")
    for name, dtype in docs.dtypes:
        if name == "text" or (name == "n_chars" and dtype in ("int", "bigint")):
            row = row.withField(name, coalesce(updates[name], col("row")[name]))
    redacted = map_texts(redact_batch, "string", sanitize_text()).alias("redacted")
    return (
        docs.select(struct("*").alias("row"), redacted)
        .select(row.alias("row"))
        .select("row.*")
    )


def find_common_words(docs: DataFrame, limit: int = DICTIONARY_SIZE) -> list[str]:
    """Return up to ``limit`` alphabetic words that repeat in the corpus, most frequent first.

    Credentials are excluded from the counts to keep widely copied passwords out of the dictionary.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                scrubbed_texts = pc.replace_substring_regex(
                    batch["text"][row_slice], CREDENTIAL_RULE.pattern, " "
                )
                words, counts = (
                    split_unicode_words(scrubbed_texts)
                    .values.cast(pa.string())
                    .value_counts()
                    .flatten()
                )
                is_word = pc.and_(
                    pc.utf8_is_alpha(words),
                    pc.less_equal(pc.utf8_length(words), MAX_PATTERN_LENGTH),
                )
                yield pa.record_batch([words, counts], ["word", "n"]).filter(is_word)

    partial_counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_words, "word string, n bigint"
    )
    with columnar_copy(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")), compact=True
    ) as counts_df:
        top_words = collect_most_frequent(counts_df, col("n"), limit)
    return top_words.sort_by([("n", "descending"), ("word", "ascending")])[
        "word"
    ].to_pylist()


def _scan(
    texts: pa.Array, estimator: GuessCostEstimator, min_bits: float
) -> list[list[Secret]]:
    secrets_by_row = [[] for _ in range(len(texts))]
    for rule in RULES:
        # Prefilter with Arrow's regex matcher, which is fast but does not return match offsets.
        for row in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)):
            secrets_by_row[row] += _find_matches(
                rule, texts[row].as_py(), estimator, min_bits
            )
    return [
        sorted(secrets, key=lambda secret: secret.start) for secrets in secrets_by_row
    ]


def _find_matches(
    rule: SecretRule, text: str, estimator: GuessCostEstimator, min_bits: float
) -> Iterator[Secret]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        value, (start, end) = match[match.lastindex], match.span(match.lastindex)
        if rule != CREDENTIAL_RULE:
            if len(value) >= rule.min_length:
                yield Secret(rule.kind, *match.span(), start)
        elif not _PLACEHOLDER_PATTERN.fullmatch(value):
            segments = estimator.cheapest(value)
            if (bits := total_bits(segments)) >= min_bits:
                yield Secret(
                    rule.kind,
                    start,
                    end,
                    start,
                    bits,
                    [segment.pattern for segment in segments],
                )


def _mask_secrets(text: str, secrets: Sequence[Secret]) -> str:
    parts, cursor = [], 0
    for secret in sorted(secrets, key=lambda secret: secret.value_start):
        if secret.value_start >= cursor:
            parts += [text[cursor : secret.value_start], MASK]
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])
