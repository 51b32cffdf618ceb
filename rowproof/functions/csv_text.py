"""Split CSV text into records and fields with built-in expressions.

Outside quotes, LF, CRLF and a lone CR each end a line, and empty lines are skipped. A quote opens
only at the start of a field, and text after the closing quote continues the value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# A field is an optional quoted part followed by plain text. Possessive quantifiers keep matching
# time linear and stack depth constant. The patterns behave the same in Java and Python.
QUOTED_CONTENT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_CONTENT}"|(?!"))[^,\r\n]*+'
RECORD = rf"{FIELD}(?:,{FIELD})*+"
BALANCED_QUOTES = rf'(?:[^"]++|(?<=[^,\r\n])"|"{QUOTED_CONTENT}")*+'
QUOTED_FIELD = rf'(?s)\A"({QUOTED_CONTENT})"(.*)'


def split_records(text: Column) -> Column:
    """Split CSV text into an array of records, or return null if a quoted field is unterminated."""
    lines = split(text, r"[\r\n]++")
    records = regexp_extract_all(text, lit(rf"({RECORD})(?:[\r\n]++|\z)"))
    has_balanced_quotes = text.rlike(rf"\A{BALANCED_QUOTES}\z")
    return array_remove(
        when(~text.contains('"'), lines).when(has_balanced_quotes, records), ""
    )


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted values."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({FIELD}),"))
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def join_fields(*values: Column) -> Column:
    """Format values as a CSV record with minimal quoting. Nulls become empty fields."""
    texts = [coalesce(value.cast("string"), lit("")) for value in values]
    quoted_texts = [
        concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"')) for text in texts
    ]
    fields = [
        when(text.rlike('[,"\r\n]'), quoted).otherwise(text)
        for text, quoted in zip(texts, quoted_texts)
    ]
    # Always quote a single-field record, since an unquoted empty field would be an empty line.
    return concat_ws(",", *fields) if len(values) > 1 else quoted_texts[0]


def _unquote(field: Column) -> Column:
    """Unquote a field. The regex is only needed for escaped quotes or text after the closing quote."""
    inner_text = substr(field, lit(2), length(field) - 2)
    unescaped = replace(regexp_extract(field, QUOTED_FIELD, 1), lit('""'), lit('"'))
    return (
        when(~field.startswith('"'), field)
        .when(~inner_text.contains('"'), inner_text)
        .otherwise(concat(unescaped, regexp_extract(field, QUOTED_FIELD, 2)))
    )
