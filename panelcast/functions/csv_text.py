"""CSV line splitting and quote validation. ``from_csv`` requires a fixed schema and ignores malformed quoting."""

_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|(?!")[^,]*+)'
_STRICT_FIELD = f'(?:"{_QUOTED_CONTENT}"|[^",]*+)'


def split_fields(line: str) -> str:
    """Split a line into an array of fields, preserving their quotes."""
    quote_aware_split = (
        f"regexp_extract_all(concat({line}, ','), r'{_FIELD_AND_COMMA}', 1)"
    )
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def unquote(field: str) -> str:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if({field} LIKE '"%"', {unescaped}, {field})"""


def strip_carriage_return(line: str) -> str:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def is_well_formed(record: str) -> str:
    """Check that every quoted field ends at its closing quote. Quotes inside unquoted fields are treated literally."""
    return rf"""(NOT contains({record}, '"') OR {record} RLIKE r'^(?:{_FIELD},)*+{_FIELD}\r?\z')"""


def unclosed_field_index(line: str) -> str:
    """Return the 1-based index of the unterminated quoted field in an otherwise well-formed line, or null."""
    closed_line = f"""concat({line}, '"')"""
    has_unclosed_quote = rf"""contains({line}, '"') AND {line} RLIKE r'^(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'"""
    return f"if({has_unclosed_quote}, size({split_fields(closed_line)}), NULL)"


def parse_continuation_line(line: str) -> dict[str, str]:
    """Parse a line that starts inside a quoted field.

    ``gained`` is the number of fields the line adds. ``closes`` is true if the line terminates the record, null if it
    ends inside a quoted field, and false if its quoting is malformed. A quote inside an unquoted field also counts as
    malformed here, because it suggests the line was misidentified as a continuation.
    """
    ends_in_quotes = rf"""{line} RLIKE r'^{_QUOTED_CONTENT}(?:",(?:{_STRICT_FIELD},)*+"{_QUOTED_CONTENT})?\z'"""
    closes_record = (
        rf"""{line} RLIKE r'^{_QUOTED_CONTENT}"(?:,{_STRICT_FIELD})*+\r?\z'"""
    )
    delimiters = f"""regexp_replace(concat('"', {line}), '"[^"]*+"?|[^",]++', '')"""
    return {
        "gained": f"length({delimiters})",
        "closes": f"if({ends_in_quotes}, NULL, {closes_record})",
    }
