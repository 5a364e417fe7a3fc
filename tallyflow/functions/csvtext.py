"""Column expressions for parsing individual CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted field (inner quotes doubled) or an unquoted one. Possessive quantifiers avoid stack overflows on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of untrimmed strings, or return null if its quoting is malformed.

    `from_csv` is not used because it silently repairs malformed quoting.
    """
    terminated_line = F.concat(line, F.lit(","))
    fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(_FIELD_PATTERN), 1), _unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"), fields
    )


def _unquote(field: Column) -> Column:
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
