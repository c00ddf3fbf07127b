"""A custom regressor that also serves as a template for adding models beyond the built-in families.

A regressor only needs a ``fit`` method that takes a DataFrame of ``features`` vectors and ``label``. It can return a
``Predictor``, as this one does, or an MLlib model, so every MLlib regressor also satisfies the interface.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from panelcast.functions.sql import to_aliased_columns, double


@dataclass(frozen=True)
class AnalogueCurve:
    """Linearly interpolates the per-bin mean labels along one feature, with constant extrapolation at both ends."""

    input_index: int
    levels: tuple[float, ...]
    labels: tuple[float, ...]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return np.interp(
            np.arcsinh(inputs[:, self.input_index]), self.levels, self.labels
        )


@dataclass(frozen=True)
class AnalogueRegressor:
    """Predicts the mean label of the training rows that have a similar value for one feature.

    Values are grouped into bins of ``bin_width`` on a signed logarithmic (asinh) scale. The full range of doubles spans
    under 1,500 units on this scale, which bounds the model size regardless of the row count.
    """

    input_index: int
    bin_width: float = 0.25

    single_pass = True

    def fit(self, vectors: DataFrame) -> AnalogueCurve:
        """Fit the curve with a single aggregation over all rows."""
        values = vectors.select(
            vector_to_array("features")[self.input_index].alias("value"), "label"
        )
        binned = values.selectExpr(
            "asinh(value) AS level",
            f"floor(level / {double(self.bin_width)}) AS bin",
            "label",
        )
        means = binned.groupBy("bin").agg(
            *to_aliased_columns({"level": "avg(level)", "label": "avg(label)"})
        )
        _, levels, labels = zip(*sorted(means.collect()))
        return AnalogueCurve(self.input_index, levels, labels)
