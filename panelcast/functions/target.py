"""The target transform and its inverse. Case counts are heavy-tailed, so models are fitted to ln(1 + cases)."""

from panelcast.functions.cells import finite_or_null

LOG1P = "log1p"


def transform_target(cases: str) -> str:
    """Log-transform a case count into a training label. The result is null for counts of -1 or less."""
    return f"log1p({cases})"


def invert_target(raw_prediction: str, transform: str | None = LOG1P) -> str:
    """Convert a raw prediction to a case count. Log-scale predictions are clipped at 0, and overflow yields null."""
    if transform != LOG1P:
        return finite_or_null(raw_prediction)
    return finite_or_null(f"expm1(if({raw_prediction} < 0, 0D, {raw_prediction}))")
