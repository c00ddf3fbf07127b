"""Detect and collapse periodic runs of repeated words, which are common in spam and degenerate model output.

A run never spans multiple texts, so each partition is processed independently, without a shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from panelcast.llm.suffix_classes import Run, find_maximal_runs
from panelcast.llm.words import SHINGLE_MULTIPLIER, Words, slice_bounds

_RUN_TYPE = pa.struct(dict.fromkeys(Run._fields, pa.int64()))
_FINDING_TYPE = pa.struct(
    {"runs": pa.list_(_RUN_TYPE), "dropped_words": pa.int64(), "collapsed": pa.string()}
)
_NO_RUNS = {"runs": [], "dropped_words": 0}
_SPACED_WORD = re.compile(rb"\s*+\S++")


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` repetitions of its smallest period."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_words < 2 or self.min_repeats < 2:
            raise ValueError("Need min_words >= 2 and min_repeats >= 2")

    @property
    def least_lcp(self) -> int:
        """Minimum number of words in a qualifying run after its first period.

        Edges between suffixes whose longest common prefix (LCP) is below this can be skipped.
        """
        return self.min_words - self.min_words // self.min_repeats

    def runs(self, words: np.ndarray) -> list[Run]:
        """Return the runs that meet both thresholds, sorted by start and then period."""
        candidates = find_maximal_runs(words, self.least_lcp)
        qualifying_runs = (
            run
            for run in candidates
            if run.length >= max(self.min_words, self.min_repeats * run.period)
        )
        return sorted(qualifying_runs, key=lambda run: (run.start, run.period))


def collapse_runs(
    documents: DataFrame, rule: RunRule = RunRule(), text_col: str = "text"
) -> DataFrame:
    """Find all periodic runs in each full text and drop the words after each run's first period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal span in which words
    ``period`` positions apart are equal, where ``period`` is the smallest such distance. Runs may overlap or nest.

    Returns every row with the collapsed text, ``runs`` (``start``, ``length`` and ``period``, sorted by start and then
    period) and ``dropped_words``. Existing columns with these names are replaced. Each dropped word is removed with its
    leading whitespace, and everything else is preserved. Null and empty texts have no runs and are unchanged. Results
    depend only on the text, so duplicate rows and nulls in other columns have no effect. Empty input produces empty
    output.
    """

    @F.arrow_udf(from_arrow_type(_FINDING_TYPE))
    def collapse_udf(texts: pa.Array) -> pa.Array:
        batch_findings = (
            _collapse_batch(texts[start:stop], rule)
            for start, stop in slice_bounds(texts)
        )
        return pa.array(
            [finding for findings in batch_findings for finding in findings],
            _FINDING_TYPE,
        )

    result = collapse_udf(documents[text_col])
    collapsed = F.coalesce(result["collapsed"], documents[text_col])
    return documents.withColumns(
        {
            text_col: collapsed,
            "runs": result["runs"],
            "dropped_words": result["dropped_words"],
        }
    )


def _collapse_batch(texts: pa.Array, rule: RunRule) -> list[dict]:
    words = Words.of(texts)
    findings = [_NO_RUNS] * len(texts)
    for row in _find_candidate_rows(words, rule.least_lcp):
        codes = words.codes[words.bounds[row] : words.bounds[row + 1]]
        if runs := rule.runs(codes):
            keep_mask = _build_keep_mask(runs, len(codes))
            collapsed = _filter_words(texts[row].as_buffer().to_pybytes(), keep_mask)
            findings[row] = {
                "runs": runs,
                "dropped_words": len(codes) - keep_mask.sum(),
                "collapsed": collapsed,
            }
    return findings


def _find_candidate_rows(words: Words, min_lcp: int) -> list[int]:
    """Return the indices of texts with a repeated ``min_lcp``-word shingle hash. Other texts have no qualifying run."""
    row_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    hashes = (row_indices << 32 | words.codes).view(np.uint64)
    width = 1
    while width < min_lcp:
        shift = min(width, min_lcp - width)
        mixed = hashes[:-shift] * np.uint64(SHINGLE_MULTIPLIER)
        hashes = (mixed ^ mixed >> np.uint64(29)) + hashes[shift:]
        width = width + shift
    order = np.argsort(hashes)
    repeated = np.flatnonzero(np.diff(hashes[order]) == 0)
    return np.union1d(
        row_indices[order[repeated]], row_indices[order[repeated + 1]]
    ).tolist()


def _build_keep_mask(runs: Sequence[Run], num_words: int) -> np.ndarray:
    start, length, period = np.array(runs).T
    deltas = np.bincount(start + period, minlength=num_words + 1) - np.bincount(
        start + length, minlength=num_words + 1
    )
    return deltas.cumsum()[:-1] == 0


def _filter_words(text: bytes, keep_mask: np.ndarray) -> bytes:
    body = text.rstrip()
    return (
        b"".join(compress(_SPACED_WORD.findall(body), keep_mask.tolist()))
        + text[len(body) :]
    )
