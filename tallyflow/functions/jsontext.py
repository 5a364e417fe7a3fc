"""Strict JSON parsing that tolerates type mismatches in individual fields."""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterator
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

STRING_MARKER = " "

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# The key is random so that input cannot close the wrapper object or spoof the end sentinel.
_WRAPPER_KEY = f"f{secrets.token_hex(8)}"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Matches Spark's output for numbers that it may reformat when coercing them to strings.
_COERCED_NUMBER_PATTERN = r'\A(?:0|-?\d++\.\d[\dE-]*+|"?-?Infinity"?)\z'
_SPECIAL_NUMBERS = ["0", '"Infinity"', '"-Infinity"']


def parse_object(text: Column, struct_type: str) -> Column:
    """Parse JSON text into the two columns `document` and `mistyped`.

    `document` has the given struct type and is null unless the text is exactly one complete JSON
    object. A type mismatch nulls only the affected field and sets `mistyped`.

    `from_json` ignores trailing content after the first value, so the text is wrapped in an array
    and followed by a sentinel element. It also reports syntax and type errors identically, and
    reformats numbers in string fields. Only the rare rows that may be affected are parsed again.

    The result is a generator that yields one row per input row. Spark does not inline generators
    into downstream filters, so filtering on the document does not parse the text again.
    """
    paths = _string_field_paths(struct_type)
    element_type = (
        f"struct<{_WRAPPER_KEY}: boolean, {struct_type.removeprefix('struct<')}"
    )

    def parse_wrapped(json_text: Column, schema: str) -> Column:
        wrapped_json = F.concat(
            F.lit(f'{{"{_WRAPPER_KEY}":['),
            json_text,
            F.lit(f',{{"{_WRAPPER_KEY}":true}}]}}'),
        )
        return F.from_json(
            wrapped_json,
            f"{_WRAPPER_KEY} array<{schema}>, fault string",
            _STRICT_JSON_OPTIONS,
        )

    def has_sentinel(wrapper: Column) -> Column:
        return F.get(wrapper[_WRAPPER_KEY], 1)[_WRAPPER_KEY]

    def unwrap(wrapper: Column) -> Column:
        has_error = wrapper["fault"].isNotNull()
        document = F.get(wrapper[_WRAPPER_KEY], 0)
        is_complete = F.when(
            has_error,
            has_sentinel(parse_wrapped(text, f"struct<{_WRAPPER_KEY}: boolean>")),
        ).otherwise(has_sentinel(wrapper))
        if paths:
            name_pattern = "|".join(sorted({re.escape(path[-1]) for path in paths}))
            quoted_json = F.regexp_replace(
                text, rf'("(?:{name_pattern})"\s*+:\s*+)({_NUMBER_PATTERN})', '$1"$2"'
            )
            reparsed = F.get(parse_wrapped(quoted_json, element_type)[_WRAPPER_KEY], 0)
            document = F.when(
                _may_have_coerced_number(document, paths), reparsed
            ).otherwise(document)
        return F.struct(
            F.when(is_complete, document).alias("document"), has_error.alias("mistyped")
        )

    def drop_sentinel_field(result: Column) -> Column:
        return result.dropFields(f"document.{_WRAPPER_KEY}")

    return F.inline(
        F.transform(
            F.transform(F.array(parse_wrapped(text, element_type)), unwrap),
            drop_sentinel_field,
        )
    )


@cache
def parse_message(struct_type: str) -> Column:
    """Apply `parse_object` to `msg_value`. The expression is cached because streams need it for every micro-batch."""
    return parse_object(F.col("msg_value"), struct_type)


def _may_have_coerced_number(struct: Column, paths: list[tuple[str, ...]]) -> Column:
    """Check whether a string field may have been coerced from a number. Cheap prechecks usually skip the regex."""

    def any_leaf_matches(row: Column) -> Column:
        leaves = [row[name] for name, *rest in paths if not rest]
        return reduce(
            or_,
            [
                (leaf.contains(".") | leaf.isin(_SPECIAL_NUMBERS))
                & leaf.rlike(_COERCED_NUMBER_PATTERN)
                for leaf in leaves
            ],
        )

    conditions = (
        [F.exists(F.when(struct.isNotNull(), F.array(struct)), any_leaf_matches)]
        if min(map(len, paths)) == 1
        else []
    )
    for name in dict.fromkeys(path[0] for path in paths if len(path) > 1):
        conditions.append(
            _may_have_coerced_number(
                struct[name], [path[1:] for path in paths if path[0] == name]
            )
        )
    return reduce(or_, conditions)


@cache
def _string_field_paths(struct_type: str) -> list[tuple[str, ...]]:
    """Return the paths of all string fields in a struct type, including those in nested structs."""

    def iter_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from ((field.name, *path) for path in iter_paths(field.dataType))
            elif isinstance(field.dataType, StringType):
                yield (field.name,)

    return list(iter_paths(StructType.fromDDL(struct_type)))


def quote_numbers(text: Column) -> Column:
    """Convert every JSON number to a string, preserving its original formatting."""
    return F.regexp_replace(
        text, rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)({_NUMBER_PATTERN})', '$1"$2"'
    )


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string, including object keys, with `STRING_MARKER`.

    A string map accepts values of any type, but needs the marker to distinguish `1` from `"1"`.
    Once escaped quotes are rewritten as Unicode escapes, a space can be inserted after every quote:
    it becomes part of the string after an opening quote and is ignored after a closing one.
    """
    escaped_text = text
    for character in ("\\", '"'):
        escaped_text = F.replace(
            escaped_text, F.lit("\\" + character), F.lit(unicode_escape(character))
        )
    return F.replace(
        F.when(text.contains("\\"), escaped_text).otherwise(text),
        F.lit('"'),
        F.lit('"' + STRING_MARKER),
    )


def unicode_escape(character: str) -> str:
    """Return the JSON Unicode escape sequence for a character."""
    return f"\\u{ord(character):04x}"


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest used in place of the full message in shuffles and streaming state."""
    return F.unhex(F.sha2(text, 256))
