"""Column definitions and schema validation for monthly panels."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

TARGET = "disease_cases"
CLIMATE = ("rainfall", "mean_temperature")
COVARIATES = (*CLIMATE, "population")
MEASURES = (*COVARIATES, TARGET)

PANEL_KEY = ("location", "time_period")
ROW_KEY = ("row_id", *PANEL_KEY)
PANEL_COLUMNS = ("time_period", "location", *MEASURES)
PANEL_SCHEMA = "time_period STRING, location STRING, " + ", ".join(
    f"{name} DOUBLE" for name in MEASURES
)

# Header names of a DataFrame index that was exported to CSV.
INDEX_HEADERS = ("", "Unnamed: 0")

# Set by the CSV readers on records with more fields than their header. Their values are unreliable.
EXTRA_FIELDS_FLAG = "_overlong"

# Source metadata of a CSV row: ``file``, ``line_no``, raw ``text`` and the ``is_broken`` flag for malformed quoting.
ORIGIN = "_origin"

# Column prefixes for feature values and attributions in explanation output.
VALUE_PREFIX = "value__"
SHAP_PREFIX = "shap__"

SEED = 42


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Fail fast with ``MissingColumnError`` if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"The {input_name} has no column {', '.join(map(repr, missing))}"
        )
