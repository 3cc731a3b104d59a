"""Header parsing for Base64-encoded PNM images (PBM, PGM, PPM).

A header has four tokens: magic number, width, height and maximum sample value. They are separated by
whitespace and ``#`` comments, and the header must end before the first non-ASCII byte.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    decode,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    replace,
    split,
    struct,
    substring,
    try_to_binary,
    when,
)

from tillworks.functions.evaluation import let

HEADER_FIELDS = ("magic", "width", "height", "max_value")

_SEPARATOR = r"(?:\s++|#[^\n\x80-\xff]*+)"
_TOKEN = r"[^\s#\x80-\xff]++"
_HEADER = rf"^{_SEPARATOR}*+{_TOKEN}(?:{_SEPARATOR}++{_TOKEN}){{3}}"

# Nearly all headers fit in this many bytes. Longer ones fall back to scanning the whole image.
_TYPICAL_HEADER_BYTES = 128


def decode_base64(text: Column) -> Column:
    """Decode standard Base64 with optional padding and line breaks. Return null for invalid input.

    Spark's decoder also ignores spaces and tabs. A length check detects those far more cheaply than
    validating every character, and line breaks only need to be stripped when that check fails.
    """

    def decode_strict(encoded: Column) -> Column:
        padding = (
            when(encoded.endswith("=="), 2).when(encoded.endswith("="), 1).otherwise(0)
        )
        unpadded_length = octet_length(encoded) - padding
        decoded = try_to_binary(encoded, lit("base64"))
        return let(
            decoded,
            lambda data: when(ceil(length(data) / 0.75) == unpadded_length, data),
        )

    single_line = replace(replace(text, lit("\n")), lit("\r"))
    return coalesce(decode_strict(text), let(single_line, decode_strict))


def extract_header_text(image: Column) -> Column:
    """Return an image's header text through its fourth token, or an empty string if there is none.

    Only a short prefix is decoded when the header ends within it, to avoid decoding all pixel data.
    """

    def match_header(data: Column) -> Column:
        return regexp_extract(decode(data, "ISO-8859-1"), _HEADER, 0)

    def rescan_if_incomplete(prefix_match: Column) -> Column:
        is_complete = length(prefix_match).between(1, _TYPICAL_HEADER_BYTES - 1)
        return when(is_complete, prefix_match).otherwise(match_header(image))

    return let(
        match_header(substring(image, 1, _TYPICAL_HEADER_BYTES)), rescan_if_incomplete
    )


def tokenize_header(header: Column) -> Column:
    """Split the output of :func:`extract_header_text` into tokens."""
    return array_remove(split(header, f"{_SEPARATOR}++"), "")


def parse_header_metadata(tokens: Column) -> Column:
    """Parse the four tokens into a struct. Return null unless the last three are 64-bit integers."""
    width, height, max_value = (
        _parse_integer(get(tokens, index)) for index in (1, 2, 3)
    )
    values = (get(tokens, 0), width, height, max_value)
    metadata = struct(
        *(value.alias(name) for name, value in zip(HEADER_FIELDS, values))
    )
    return when(
        width.isNotNull() & height.isNotNull() & max_value.isNotNull(), metadata
    )


def _parse_integer(token: Column) -> Column:
    return when(token.rlike(r"^[+-]?\d+\z"), token.try_cast("bigint"))
