"""Digests of data and settings, used as cache keys so that stored results are reused only for identical inputs."""

import hashlib

from pyspark.sql import DataFrame

# Order-independent aggregates that fingerprint a set of rows. Hashing JSON distinguishes nulls in different columns.
DIGEST_AGGREGATES = (
    "count(*)",
    "sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(38, 0)))",
)


def digest(*parts: object) -> str:
    """Return a short hash of ``parts``. Each value must be fully described by its ``repr``."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def compute_content_digest(df: DataFrame) -> str:
    """Compute a digest of all rows in one pass, without shuffling them."""
    return digest(*df.selectExpr(*DIGEST_AGGREGATES).first())
