"""A predictor bundled with the metadata required for inference."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np

from panelcast.features import STANDARD_FEATURES, FeatureSet, UndefinedFeatureError
from panelcast.functions.arithmetic import Arithmetic, Value
from panelcast.functions.target import LOG1P


@dataclass(frozen=True)
class Model:
    """A saved or newly fitted model.

    ``predictor`` is a ``Predictor``, or an MLlib transformer from ``features`` to ``prediction``. A model that is
    not a bundle is a bare estimator: it uses only the current row's covariates and needs no history.
    ``feature_definitions`` holds the training feature definitions as JSON; legacy models have none.
    ``settings`` holds the hyperparameters as JSON if the model was selected by tuning.
    """

    name: str
    predictor: Any
    features: tuple[str, ...]
    fill_values: tuple[float, ...]
    lags: tuple[int, ...] | None = None
    target_transform: str | None = None
    is_bundle: bool = True
    eval_metric: str | None = None
    metrics: Mapping[str, float | None] | None = None
    feature_definitions: str | None = None
    settings: str | None = None

    def feature_set(self, override: FeatureSet | None = None) -> FeatureSet:
        """Return ``override``, falling back to the training feature set and then the standard features.

        If the model has feature definitions, the result must define every feature the model uses.
        """
        if not self.feature_definitions:
            return override or STANDARD_FEATURES
        features = override or FeatureSet.from_json(self.feature_definitions)
        if undefined := [name for name in self.features if name not in features.names]:
            raise UndefinedFeatureError(undefined)
        return features

    def known_features(self, features: FeatureSet) -> tuple[str, ...]:
        """Return the feature names available to the model, excluding case lags not listed in ``lags``."""
        return self.feature_set(features).names_with(self.lags or ())

    def inputs(
        self, values: Mapping[str, Value], features: FeatureSet, backend: Arithmetic
    ) -> list[Value | float]:
        """Return the predictor's inputs in order, imputing missing values from ``fill_values``.

        An undefined feature raises an error, except in legacy models without definitions, where it defaults to 0.
        """
        known_names = self.known_features(features)
        return [
            backend.fill(values[name], fill_value) if name in known_names else 0.0
            for name, fill_value in zip(self.features, self.fill_values, strict=True)
        ]

    def cases(self, raw: np.ndarray) -> np.ndarray:
        """Convert raw outputs to case counts, with NaN on overflow. NumPy equivalent of ``invert_target``."""
        cases = (
            np.expm1(np.maximum(raw, 0.0)) if self.target_transform == LOG1P else raw
        )
        return np.where(np.isfinite(raw) & np.isfinite(cases), cases, np.nan)
