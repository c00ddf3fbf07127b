"""Feature definitions shared by training and forecasting.

Lags and windows are based on preceding *rows* of a series, not calendar months. Features never use the current row's
case count.
"""

import json
import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark import cloudpickle

from panelcast.functions.arithmetic import Arithmetic, Value
from panelcast.functions.formulas import record_formula, restore
from panelcast.functions.moments import Moments
from panelcast.operators.past import PRIOR_ROWS, Lookback, lag_name
from panelcast.schema import COVARIATES, MEASURES, TARGET
from panelcast.sources.digests import digest

MONTH = "month"

Values = Mapping[str, Value]


class UndefinedFeatureError(ValueError):
    """Raised when a model was trained with features whose definitions are unavailable."""

    def __init__(self, names: Iterable[str]) -> None:
        super().__init__(
            f"No definition of the feature {', '.join(map(repr, names))}; pass the features of training"
        )


def default_name(measure: str) -> str:
    """Return the name of the column that holds a measure's fallback value for forecasting."""
    return f"{measure}__default"


def _default_if_short_history(
    value: Value, measure: str, min_rows: int, row: Values, fn: Arithmetic
) -> Value:
    return fn.where(row[PRIOR_ROWS] < min_rows, row[default_name(measure)], value)


def _clipped_log1p(value: Value, fn: Arithmetic) -> Value:
    return fn.log1p(fn.where(value < 0, 0.0, value))


@dataclass(frozen=True)
class Feature:
    """A named model input."""

    name: str

    def value(self, row: Values, fn: Arithmetic) -> Value:
        """Compute the feature for a row. The result is missing if the required rows or values are missing."""
        raise NotImplementedError

    def cold_start(self, value: Value, row: Values, fn: Arithmetic) -> Value:
        """Apply the cold-start fallback to ``value``. Training can drop incomplete rows, but forecasting cannot."""
        return value


@dataclass(frozen=True)
class Covariate(Feature):
    """A covariate of the current row. If ``imputed``, missing values are filled with the default when forecasting."""

    imputed: bool = False

    def value(self, row: Values, fn: Arithmetic) -> Value:
        return row[self.name]

    def cold_start(self, value: Value, row: Values, fn: Arithmetic) -> Value:
        return fn.fill(value, row[default_name(self.name)]) if self.imputed else value


@dataclass(frozen=True)
class Lag(Feature):
    """The value of a measure ``rows`` rows earlier."""

    measure: str
    rows: int

    def value(self, row: Values, fn: Arithmetic) -> Value:
        return row[lag_name(self.measure, self.rows)]

    def cold_start(self, value: Value, row: Values, fn: Arithmetic) -> Value:
        return _default_if_short_history(value, self.measure, self.rows, row, fn)


@dataclass(frozen=True)
class LogLag(Lag):
    """A lag transformed to the training scale, ln(1 + value). Negative values are clipped to 0."""

    def value(self, row: Values, fn: Arithmetic) -> Value:
        return _clipped_log1p(super().value(row, fn), fn)

    def cold_start(self, value: Value, row: Values, fn: Arithmetic) -> Value:
        return fn.where(
            row[PRIOR_ROWS] < self.rows,
            _clipped_log1p(row[default_name(self.measure)], fn),
            value,
        )


@dataclass(frozen=True)
class RollingMean(Feature):
    """The mean of a measure over up to ``rows`` preceding rows, ignoring missing values."""

    measure: str
    rows: int

    def value(self, row: Values, fn: Arithmetic) -> Value:
        lag_values = [
            row[lag_name(self.measure, offset)] for offset in range(self.rows, 0, -1)
        ]
        return fn.divide(
            sum(fn.fill(value, 0.0) for value in lag_values),
            sum(map(fn.present, lag_values)),
        )

    def cold_start(self, value: Value, row: Values, fn: Arithmetic) -> Value:
        return _default_if_short_history(value, self.measure, 1, row, fn)


@dataclass(frozen=True)
class RunningMean(Feature):
    """The mean of a measure over all preceding rows, ignoring missing values."""

    measure: str

    def value(self, row: Values, fn: Arithmetic) -> Value:
        return Moments.read(row, self.measure).mean(fn)

    def cold_start(self, value: Value, row: Values, fn: Arithmetic) -> Value:
        return _default_if_short_history(value, self.measure, 1, row, fn)


@dataclass(frozen=True)
class RunningStd(Feature):
    """The sample standard deviation of a measure over all preceding rows; 0 with fewer than two values."""

    measure: str

    def value(self, row: Values, fn: Arithmetic) -> Value:
        return Moments.read(row, self.measure).std(fn)


@dataclass(frozen=True)
class Formula(Feature):
    """A feature computed by ``rule(row, fn)`` from the row's covariates, calendar ``month`` and other features.

    A rule can reference other formulas only if they are declared before it. On a cold start the value is 0 until the
    series has ``rows_needed`` preceding rows.
    """

    rule: Callable[[Values, Arithmetic], Value]
    rows_needed: int = 0

    def value(self, row: Values, fn: Arithmetic) -> Value:
        return self.rule(row, fn)

    def cold_start(self, value: Value, row: Values, fn: Arithmetic) -> Value:
        return (
            fn.where(row[PRIOR_ROWS] < self.rows_needed, 0.0, value)
            if self.rows_needed
            else value
        )


_FEATURE_TYPES = {
    cls.__name__: cls
    for cls in (Covariate, Lag, LogLag, RollingMean, RunningMean, RunningStd, Formula)
}


def _definition(feature: Feature) -> dict:
    """Serialize a feature to a dict. For custom code that cannot be serialized, only the name is stored."""
    fields = vars(feature) | (
        {"rule": record_formula(feature.rule)} if isinstance(feature, Formula) else {}
    )
    if type(feature) not in _FEATURE_TYPES.values() or None in fields.values():
        return {"name": feature.name}
    return {"kind": type(feature).__name__, **fields}


def _deserialize_feature(kind: str, **fields) -> Feature:
    try:
        if "rule" in fields:
            fields["rule"] = restore(fields["rule"])
        return _FEATURE_TYPES[kind](**fields)
    except (LookupError, TypeError, ValueError) as error:
        raise ValueError(
            f"Cannot restore the definition of the feature {fields.get('name')!r}: {error!r}"
        ) from error


@dataclass(frozen=True)
class FeatureSet:
    """A collection of features in model input order.

    If ``cold_start`` is false, features with insufficient history stay missing when forecasting, as in training.
    """

    features: tuple[Feature, ...]
    cold_start: bool = True

    def __post_init__(self) -> None:
        if len(set(self.names)) < len(self.names) or TARGET in self.names:
            raise ValueError(
                f"Feature names must differ from each other and from {TARGET!r}"
            )
        for feature in self.features:
            measure = getattr(feature, "measure", TARGET)
            lookback_rows = getattr(feature, "rows", 1)
            if (
                measure not in MEASURES
                or not isinstance(lookback_rows, int)
                or lookback_rows < 1
            ):
                raise ValueError(
                    f"{feature.name!r} must look at earlier rows of one of {', '.join(MEASURES)}"
                )

    @cached_property
    def names(self) -> tuple[str, ...]:
        """All feature names."""
        return tuple(feature.name for feature in self.features)

    @property
    def derived(self) -> tuple[str, ...]:
        """The names of the features that are not columns of the panel."""
        return tuple(name for name in self.names if name not in COVARIATES)

    @property
    def coded(self) -> tuple[Feature, ...]:
        """The features implemented in custom code that cannot be serialized to JSON."""
        return tuple(
            feature for feature in self.features if "kind" not in _definition(feature)
        )

    @cached_property
    def case_lags(self) -> dict[str, int]:
        """Target lag offsets by feature name. Training drops a lag if any series is too short for it."""
        return {
            lag.name: lag.rows for lag in self._of_kind(Lag) if lag.measure == TARGET
        }

    @cached_property
    def lookback(self) -> Lookback:
        """The lag depths and running statistics that these features require."""
        max_lags: dict[str, int] = {}
        for feature in self._of_kind(Lag, RollingMean):
            max_lags[feature.measure] = max(
                feature.rows, max_lags.get(feature.measure, 0)
            )
        running_measures = dict.fromkeys(
            feature.measure for feature in self._of_kind(RunningMean, RunningStd)
        )
        return Lookback(max_lags, tuple(running_measures))

    def names_with(self, lags: Iterable[int]) -> tuple[str, ...]:
        """Return the feature names, excluding target lags whose offset is not in ``lags``."""
        excluded_names = {
            name for name, offset in self.case_lags.items() if offset not in tuple(lags)
        }
        return tuple(name for name in self.names if name not in excluded_names)

    def plus(self, *features: Feature) -> "FeatureSet":
        """Return a copy with the given features appended."""
        return FeatureSet((*self.features, *features), self.cold_start)

    def without(self, *names: str) -> "FeatureSet":
        """Return a copy without the named features."""
        return FeatureSet(
            tuple(feature for feature in self.features if feature.name not in names),
            self.cold_start,
        )

    def evaluate(
        self, row: Values, fn: Arithmetic, forecasting: bool = False
    ) -> dict[str, Value]:
        """Compute all features from a row's covariates, month and history, plus its defaults when ``forecasting``."""
        context = dict(row)
        for feature in sorted(
            self.features, key=lambda feature: isinstance(feature, Formula)
        ):
            try:
                value = feature.value(context, fn)
            except KeyError as error:
                raise ValueError(
                    f"{feature.name!r} reads {error}, which is not defined before it"
                ) from error
            context[feature.name] = (
                feature.cold_start(value, context, fn)
                if forecasting and self.cold_start
                else value
            )
        return {name: context[name] for name in self.names}

    def to_json(self) -> str:
        """Serialize the feature definitions to JSON so they can be saved with a model."""
        return json.dumps(
            {
                "features": list(map(_definition, self.features)),
                "cold_start": self.cold_start,
            }
        )

    @classmethod
    def from_json(cls, features_json: str) -> "FeatureSet":
        """Deserialize the output of ``to_json``. Raise ``UndefinedFeatureError`` if a definition was not saved."""
        payload = json.loads(features_json)
        if undefined_names := [
            feature["name"] for feature in payload["features"] if "kind" not in feature
        ]:
            raise UndefinedFeatureError(undefined_names)
        return cls(
            tuple(_deserialize_feature(**feature) for feature in payload["features"]),
            payload.get("cold_start", True),
        )

    def digest(self) -> str:
        """Return a hash of all feature definitions, including those implemented in custom code."""
        return digest(self.to_json(), *map(cloudpickle.dumps, self.coded))

    def _of_kind(self, *feature_types: type) -> list:
        return [
            feature for feature in self.features if isinstance(feature, feature_types)
        ]


_LAST = "disease_cases_lag_1"
_BEFORE_LAST = "disease_cases_lag_2"
_RADIANS_PER_MONTH = math.tau / 12

# The 18 built-in features. Names and order match those used by saved models.
STANDARD_FEATURES = FeatureSet(
    (
        Covariate("rainfall"),
        Covariate("mean_temperature"),
        Covariate("population", imputed=True),
        Formula("month_sin", lambda row, fn: fn.sin(row[MONTH] * _RADIANS_PER_MONTH)),
        Formula("month_cos", lambda row, fn: fn.cos(row[MONTH] * _RADIANS_PER_MONTH)),
        Formula(
            "cases_diff_1",
            lambda row, fn: row[_LAST] - row[_BEFORE_LAST],
            rows_needed=2,
        ),
        RollingMean("cases_roll_mean_3", TARGET, 3),
        RollingMean("cases_roll_mean_6", TARGET, 6),
        Formula(
            "cases_growth",
            lambda row, fn: fn.divide(row[_LAST], row[_BEFORE_LAST] + 1),
            rows_needed=1,
        ),
        Formula(
            "cases_per_100k",
            lambda row, fn: fn.divide(row[_LAST] * 100_000, row["population"] + 1),
        ),
        Formula(
            "rain_temp_interaction",
            lambda row, fn: row["rainfall"] * row["mean_temperature"],
        ),
        RollingMean("rainfall_roll_mean_3", "rainfall", 3),
        RollingMean("temp_roll_mean_3", "mean_temperature", 3),
        RunningMean("location_case_mean_prior", TARGET),
        RunningStd("location_case_std_prior", TARGET),
        Lag("disease_cases_lag_1", TARGET, 1),
        Lag("disease_cases_lag_2", TARGET, 2),
        Lag("disease_cases_lag_3", TARGET, 3),
    )
)

# Groups used to aggregate the attributions of the built-in features in reports.
STANDARD_FEATURE_GROUPS = {
    "climate": ("rainfall", "mean_temperature"),
    "calendar": ("month_sin", "month_cos"),
    "population": ("population",),
    "autoregressive": tuple(STANDARD_FEATURES.case_lags),
    "rolling": (
        "cases_diff_1",
        "cases_roll_mean_3",
        "cases_roll_mean_6",
        "cases_growth",
        "cases_per_100k",
    ),
    "interactions_history": (
        "rain_temp_interaction",
        "rainfall_roll_mean_3",
        "temp_roll_mean_3",
        "location_case_mean_prior",
        "location_case_std_prior",
    ),
}
