"""Monthly periods, stored as ``YYYY-MM`` strings, which sort chronologically and are independent of time zone."""

import re

_PERIOD_PATTERN = r"^ *+(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])(?:-[0-9]{2})?+ *+\z"

# Hardcoded because exports use English month names, while the standard library's depend on the process locale.
MONTH_NAMES = "january february march april may june july august september october november december".split()
_MONTH_LABEL = re.compile(rf"({'|'.join(MONTH_NAMES)})[ _]([0-9]{{4}})")


def is_period(cell: str) -> str:
    """Check whether a cell contains ``YYYY-MM`` or a valid ``YYYY-MM-DD`` date in the years 1900 to 2099."""
    is_valid_date = (
        f"(octet_length({cell}) = 7 OR try_cast({cell} AS DATE) IS NOT NULL)"
    )
    return f"({cell} IS NOT NULL AND {cell} RLIKE r'{_PERIOD_PATTERN}' AND {is_valid_date})"


def parse_period(cell: str) -> str:
    """Extract ``YYYY-MM`` from a cell that satisfies ``is_period``."""
    return f"substring(ltrim({cell}), 1, 7)"


def parse_month_label(header: str) -> str | None:
    """Parse a column header such as ``January 2022`` or ``january_2022`` into ``YYYY-MM``, or return None."""
    match = _MONTH_LABEL.fullmatch(header.lower())
    return f"{match[2]}-{MONTH_NAMES.index(match[1]) + 1:02d}" if match else None


def year_of(period: str) -> str:
    """Extract the year from a period."""
    return f"int(substring({period}, 1, 4))"


def month_of(period: str) -> str:
    """Extract the calendar month (1-12) from a period."""
    return f"int(substring({period}, 6, 2))"


def month_index(period: str) -> str:
    """Convert a period to a count of months, so that periods can be subtracted."""
    return f"({year_of(period)} * 12 + {month_of(period)} - 1)"


def format_period(index: str) -> str:
    """Format a ``month_index`` as ``YYYY-MM``."""
    return f"format_string('%04d-%02d', ({index}) DIV 12, ({index}) % 12 + 1)"
