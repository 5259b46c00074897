"""Strict CSV line parsing. Spark's CSV reader silently accepts malformed quotes instead of reporting them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers
# keep matching linear in time and avoid stack overflows on lines of any length.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD_PATTERN = r'[^",]*+'
_LINE_PATTERN = rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN}),)++\z'
_FIELD_CONTENT_PATTERN = (
    rf'"?+((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?+,'
)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields without their enclosing quotes, or return null if the line is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(_FIELD_CONTENT_PATTERN), 1)
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        terminated_line.rlike(_LINE_PATTERN), fields
    )


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by ``split_fields``."""
    return F.replace(field, F.lit('""'), F.lit('"'))
