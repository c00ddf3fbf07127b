"""Strict parsing of string cells. These expressions never raise, regardless of the session's ANSI mode."""

# A plain cast would also accept "NaN", "inf", "5d" and hexadecimal numbers.
_DECIMAL_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is infinite or NaN."""
    # Referencing the value twice in the condition also triggers subexpression elimination, so Spark computes it once.
    return f"if(({value}) - ({value}) = 0, {value}, NULL)"


def parse_number(cell: str) -> str:
    """Parse a cell as a finite double, or return null if it is invalid.

    The sign, decimal point, exponent and surrounding spaces are optional.
    """
    return finite_or_null(
        f"try_cast(if({cell} RLIKE r'{_DECIMAL_PATTERN}', {cell}, NULL) AS DOUBLE)"
    )


def is_blank(cell: str) -> str:
    """Check whether a cell is null, empty or contains only spaces."""
    return f"({cell} IS NULL OR trim({cell}) = '')"


def is_non_empty(cell: str) -> str:
    """Check whether a cell is neither null nor empty. Identifiers are never trimmed, so a single space is valid."""
    return f"({cell} IS NOT NULL AND {cell} != '')"
