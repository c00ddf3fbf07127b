"""Test data for one location with 18 months of history and a 6-month horizon, small enough to verify by hand."""

from panelcast.features import STANDARD_FEATURES
from panelcast.models.fitting import build_model
from panelcast.models.predictors import Linear
from tests.support import series

HISTORY = series(
    "loc1",
    "2022-01",
    rainfall=[5, 8, 18, 40, 65, 90, 80, 70, 45, 20, 10, 4, 6, 9, 20, 42, 68, 88],
    mean_temperature=[
        22,
        24,
        27,
        29,
        31,
        30,
        29,
        28,
        27,
        25,
        23,
        21,
        22,
        24,
        27,
        29,
        31,
        30,
    ],
    disease_cases=[
        80,
        95,
        130,
        175,
        210,
        185,
        160,
        145,
        120,
        100,
        85,
        70,
        75,
        90,
        125,
        170,
        205,
        180,
    ],
    population=[50_000] * 18,
)

FUTURE = series(
    "loc1",
    "2023-07",
    rainfall=[75, 60, 40, 18, 8, 3],
    mean_temperature=[29, 28, 27, 25, 23, 21],
    population=[50_000] * 6,
)


def linear_model(intercept, **coefficients):
    """Build a log-scale linear model on the standard features, imputing missing inputs with 0."""
    predictor = Linear(
        intercept,
        tuple(coefficients.get(name, 0.0) for name in STANDARD_FEATURES.names),
    )
    return build_model(
        "line", predictor, STANDARD_FEATURES.names, [0.0] * len(STANDARD_FEATURES.names)
    )


MODEL = linear_model(
    4.0, disease_cases_lag_1=0.004, cases_roll_mean_3=0.001, rainfall=0.002
)
EXPECTED_FORECASTS = [
    155.804530,
    136.481079,
    118.504359,
    103.266219,
    93.488874,
    87.680674,
]
