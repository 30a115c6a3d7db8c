"""Parse the input CSV dialect: comma-delimited, LF or CRLF, doubled quotes, no trimming or backslash escapes.

Input files have different headers, but Spark's CSV source applies one schema to all files by position
and cannot distinguish missing fields from extra ones. These expressions are used to parse them instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers written by spreadsheet and dataframe tools, matched against the entire field.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED = r'"(?:[^"]++|"")*+"'
# A quote is treated as a literal unless it starts a field and has a matching closing quote.
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n|\z))++'
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Line-level RE2 patterns for the same grammar. Each matches a line that ends inside a quoted field:
# it starts outside quotes, stays inside them throughout, or closes one quoted field and opens another.
_IN_QUOTES = r'(?:[^"]|"")*'
_PLAIN = r'(?:[^",][^,]*)?'
_FIELDS_WITH_UNCLOSED_QUOTE = rf'(?:(?:"{_IN_QUOTES}")?{_PLAIN},)*"{_IN_QUOTES}$'
LINE_OPENS_QUOTE = f"^{_FIELDS_WITH_UNCLOSED_QUOTE}"
LINE_INSIDE_QUOTE = f"^{_IN_QUOTES}$"
LINE_REOPENS_QUOTE = f'^{_IN_QUOTES}"{_PLAIN},{_FIELDS_WITH_UNCLOSED_QUOTE}'


def strip_bom(content: Column) -> Column:
    """Remove the leading byte order mark, if present."""
    return F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)


def split_records(content: Column) -> Column:
    """Split file content into records, including the header. Empty lines are skipped."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def extract_header_record(content: Column) -> Column:
    """Return the header record, or null if the file is empty."""
    return F.regexp_substr(content, F.lit(_RECORD))


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def parse_column_names(header_record: Column) -> Column:
    """Parse column names from a header record. A null header returns an empty array."""
    return F.coalesce(split_fields(header_record), F.array())


def get_field_value(
    header: Column, fields: Column, column_name: Column | str
) -> Column:
    """Return the value for ``column_name``, or null if the field is missing or is a null marker."""
    value = F.get(fields, (F.array_position(header, column_name) - 1).cast("int"))
    return F.when(~value.isin(*NULL_MARKERS), value)


def _unquote(field: Column) -> Column:
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)
