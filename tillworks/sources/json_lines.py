"""Strict parsing of raw JSON lines that distinguishes malformed JSON from type mismatches."""

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform_keys,
    transform_values,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tillworks.functions.evaluation import let, evaluate_once

OK = "ok"
MALFORMED = "malformed"
BAD_TYPE = "bad_type"

# Disable the non-standard JSON extensions that Spark's parser accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized per run so that input data cannot collide with or spoof the sentinel.
_SENTINEL = f"m{uuid.uuid4().hex[:16]}"
_ERROR_FIELD = "_unparsed"

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'


def parse_object(line: Column, schema: str) -> Column:
    """Parse a line that is exactly one JSON object matching ``schema``; return null otherwise.

    String fields accept any value as its JSON text. Spark would normalize the numbers in such a value
    (1.50 becomes 1.5), so the few affected lines are reparsed with their numbers quoted.
    """
    struct_type = StructType.fromDDL(schema)
    names_pattern = "|".join(
        rf"\Q{name}\E" for name in sorted(set(_string_field_names(struct_type)))
    )
    needs_reparse = line.rlike(
        rf'"(?:{names_pattern})"\s*:\s*[-\d\[{{]'
    ) | line.contains(r"\u00")

    def restore_number_literals(record: Column) -> Column:
        string_record = from_json(_quote_numbers(line), _to_string_schema(struct_type))
        restored_record = let(
            string_record,
            lambda strings: _replace_string_fields(record, strings, struct_type),
        )
        return when(record.isNotNull() & needs_reparse, restored_record).otherwise(
            record
        )

    return let(_parse_strict(line, schema), restore_number_literals)


def is_json_object(line: Column) -> Column:
    """Check whether a line is exactly one JSON object, regardless of its fields."""
    return _parse_strict(line, "_any string").isNotNull()


def parse_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Drop rows with a blank ``raw_line`` and add ``record`` and ``status`` columns.

    The status is 'ok', 'malformed' (not a single JSON object) or 'bad_type' (a value does not match
    its declared type), and ``record`` is null unless it is 'ok'. Missing fields are null and extra
    fields are ignored. String fields accept any value as its JSON text.
    """
    line = col("raw_line")
    status = (
        when(col("record").isNotNull(), OK)
        .when(is_json_object(line), BAD_TYPE)
        .otherwise(MALFORMED)
    )
    return (
        lines.filter(line.rlike(r"\S"))
        .withColumn("record", evaluate_once(parse_object(line, schema)))
        .withColumn("status", status)
    )


def extract_field_strings(line: Column) -> Column:
    """Map each top-level field of a JSON object to its value, using JSON text for non-strings."""
    return transform_values(
        _parse_field_map(_quote_numbers(line)), lambda _, text: _unquote_numbers(text)
    )


def infer_field_types(line: Column) -> Column:
    """Map each top-level field of a JSON object to its inferred type, or null if its value is null.

    The types are 'string', 'struct', 'array', 'boolean', 'bigint' and, for other numbers, 'double'.
    """

    def infer_type(_: Column, text: Column) -> Column:
        return (
            when(text.startswith("s"), "string")
            .when(text.startswith("{"), "struct")
            .when(text.startswith("["), "array")
            .when(text.isin("true", "false"), "boolean")
            .when(text.contains("."), "double")
            .when(text.try_cast("bigint").isNotNull(), "bigint")
            .when(text.isNotNull(), "double")
        )

    # Prefix every string with "s" so it cannot be mistaken for the JSON text of another type.
    fields = _parse_field_map(
        regexp_replace(line, f'"({_STRING_CONTENT_PATTERN})"', '"s$1"')
    )
    return transform_keys(
        transform_values(fields, infer_type), lambda name, _: substr(name, lit(2))
    )


def _parse_strict(line: Column, schema: str) -> Column:
    """Parse a line wrapped in an array, requiring an appended sentinel to be the second and last item.

    On its own, ``from_json`` stops after the first value and ignores trailing content, such as a
    second record after a missing newline.
    """
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL}":['), line, lit(f',{{"{_SENTINEL}":true}}]}}')),
        f"{_SENTINEL} array<struct<{schema}, {_SENTINEL} boolean>>, {_ERROR_FIELD} string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _ERROR_FIELD},
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        is_single_value = (size(items) == 2) & get(items, 1)[_SENTINEL]
        return when(
            parsed[_ERROR_FIELD].isNull() & is_single_value,
            get(items, 0).dropFields(_SENTINEL),
        )

    return let(envelope, unwrap)


def _parse_field_map(line: Column) -> Column:
    """Parse a JSON object as a map of strings, keeping the last value for duplicate keys."""

    def deduplicate_keys(entries: Column) -> Column:
        reversed_keys = reverse(entries["key"])
        has_unique_keys = size(array_distinct(entries["key"])) == size(entries)

        def is_last_occurrence(entry: Column, position: Column) -> Column:
            return (
                array_position(reversed_keys, entry["key"]) == size(entries) - position
            )

        return when(has_unique_keys, entries).otherwise(
            F.filter(entries, is_last_occurrence)
        )

    entries = map_entries(from_json(line, "map<string, string>", STRICT_JSON_OPTIONS))
    return map_from_entries(let(entries, deduplicate_keys))


def _quote_numbers(line: Column) -> Column:
    prefix_pattern = rf'(?:"{_STRING_CONTENT_PATTERN}"|[^"\d-]++)*+'
    return regexp_replace(
        line, rf"\G({prefix_pattern})([\d-][\d.eE+-]*+)", f'$1"{_SENTINEL}$2"'
    )


def _unquote_numbers(text: Column) -> Column:
    return regexp_replace(text, f'"{_SENTINEL}([^"]*)"|^{_SENTINEL}', "$1")


def _string_field_names(data_type: DataType, name: str = "") -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _string_field_names(field.dataType, field.name)
    elif isinstance(data_type, ArrayType):
        yield from _string_field_names(data_type.elementType, name)
    elif isinstance(data_type, StringType):
        yield name


def _to_string_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_string_schema(field.dataType))
                for field in data_type
            ]
        )
    return (
        ArrayType(_to_string_schema(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else StringType()
    )


def _replace_string_fields(
    value: Column, strings: Column, data_type: DataType
) -> Column:
    """Recursively replace the string fields of ``value`` with the matching fields of ``strings``."""
    if isinstance(data_type, StructType):
        fields = (
            _replace_string_fields(value[f.name], strings[f.name], f.dataType).alias(
                f.name
            )
            for f in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return zip_with(
            value,
            strings,
            lambda item, text: _replace_string_fields(
                item, text, data_type.elementType
            ),
        )
    return _unquote_numbers(strings) if isinstance(data_type, StringType) else value
