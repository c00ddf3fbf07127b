"""Error metrics as aggregate expressions. All of them support map-side partial aggregation."""

from panelcast.functions.sql import double
from panelcast.functions.target import transform_target

MAPE = "mape_pct_nonzero_targets"
WITHIN_20PCT = "within_20pct_accuracy_nonzero_targets"
METRICS = ("mae", "rmse", "r2", "rmse_log", MAPE, WITHIN_20PCT)

# Objectives that a model search can minimise, in tie-breaking order.
OBJECTIVES = ("rmse", "mae", "mape")

# Percentage error is undefined for near-zero targets. Forecasts within the relative tolerance count as accurate.
NEAR_ZERO = 1e-6
ACCURACY_TOLERANCE = 0.2

# Weights of the composite score used to select an objective, and the lower bound on its baseline denominators.
SCORE_WEIGHTS = {
    "rmse_ratio": 0.35,
    "mae_ratio": 0.25,
    "mape_ratio": 0.25,
    "within_gap": 0.15,
}
BASELINE_FLOOR = 1e-8


def mean_absolute(error: str) -> str:
    """Return the mean absolute error (MAE)."""
    return f"avg(abs({error}))"


def mean_square(error: str) -> str:
    """Return the mean squared error (MSE)."""
    return f"avg(({error}) * ({error}))"


def root_mean_square(error: str) -> str:
    """Return the root mean squared error (RMSE)."""
    return f"sqrt({mean_square(error)})"


def r_squared(actual: str, predicted: str) -> str:
    """Return the coefficient of determination. A constant target scores 1 if predicted exactly, otherwise 0."""
    mse = mean_square(f"{actual} - {predicted}")
    return f"""CASE WHEN count({actual} - {predicted}) < 2 THEN NULL
                    WHEN min({actual}) = max({actual}) THEN double({mse} = 0)
                    ELSE 1 - try_divide({mse}, var_pop({actual})) END"""


def percentage_error(actual: str, predicted: str) -> str:
    """Return a row's absolute error as a fraction of ``actual + 1``, or null if ``actual`` is near zero."""
    return f"if(abs({actual}) > {double(NEAR_ZERO)}, abs(try_divide({actual} - {predicted}, {actual} + 1)), NULL)"


def holdout_aggregates(
    actual: str, predicted: str, raw_prediction: str
) -> dict[str, str]:
    """Return aggregate expressions for ``test_rows`` and the six ``METRICS``, keyed by name.

    ``raw_prediction`` is the unclipped model output on the log scale.
    """
    relative_error = percentage_error(actual, predicted)
    return {
        "test_rows": f"count({actual})",
        "mae": mean_absolute(f"{actual} - {predicted}"),
        "rmse": root_mean_square(f"{actual} - {predicted}"),
        "r2": r_squared(actual, predicted),
        "rmse_log": root_mean_square(f"{transform_target(actual)} - {raw_prediction}"),
        MAPE: f"100 * avg({relative_error})",
        WITHIN_20PCT: f"avg(double({relative_error} <= {double(ACCURACY_TOLERANCE)}))",
    }


def search_loss(objective: str, label: str, raw_prediction: str) -> str:
    """Return the loss that a model search minimises, on the scale of the label."""
    error = f"{label} - ({raw_prediction})"
    if objective == "rmse":
        return root_mean_square(error)
    if objective == "mae":
        return mean_absolute(error)
    if objective == "mape":
        return mean_absolute(
            f"if(abs({label}) > {double(NEAR_ZERO)}, try_divide({error}, {label}), NULL)"
        )
    raise ValueError(
        f"Unknown objective {objective!r}; choose from {', '.join(OBJECTIVES)}"
    )


def composite_score(candidate: str, baseline: str) -> dict[str, str]:
    """Return the selection ``score`` and its components, given two structs of metrics. Lower is better."""

    def ratio_to_baseline(metric: str) -> str:
        divisor = f"{baseline}.{metric}"
        floor = double(BASELINE_FLOOR)
        return f"{candidate}.{metric} / if({divisor} < {floor}, {floor}, {divisor})"

    components = {
        "rmse_ratio": ratio_to_baseline("rmse"),
        "mae_ratio": ratio_to_baseline("mae"),
        "mape_ratio": ratio_to_baseline(MAPE),
        "within_gap": f"1 - {candidate}.{WITHIN_20PCT}",
    }
    score = " + ".join(
        f"{double(weight)} * ({components[name]})"
        for name, weight in SCORE_WEIGHTS.items()
    )
    return {**components, "score": score}
