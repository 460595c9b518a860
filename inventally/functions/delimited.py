"""Parse lines of delimited text with strict quoting rules.

Spark's CSV reader uses one separator for all files and tolerates malformed quotes. These
expressions allow the separator to vary by line and detect malformed lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inventally.functions.general import accepts_name

# Possessive quantifiers avoid backtracking and stack growth on long fields.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


@accepts_name
def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed.

    A field that starts with a double quote may contain separators and escapes inner quotes by doubling
    them. It must have a closing quote, followed by a separator or the end of the line. Quotes
    anywhere else are treated as literals. ``separator`` must be a single character.
    """
    sep_pattern = separator if separator.isalnum() else f"\\{separator}"
    field = f'(?:{_QUOTED_FIELD}|(?!")[^{sep_pattern}]*+)'
    is_well_formed = line.rlike(rf"^{field}(?:{sep_pattern}{field})*+\z")
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(f"({field}){sep_pattern}"), 1
    )
    return F.when(~line.contains('"'), F.split(line, sep_pattern)).when(
        is_well_formed, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields``. Return null if it is empty."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
