"""Detect credentials in text, including inside arbitrarily nested URL, Unicode, base64 and compressed encodings.

The scan is a breadth-first search over *layers*, starting with the original text. Each layer is scanned, and the
results of one more decoding step are queued, until no new layers appear. Layers are deduplicated by content and source
span, which breaks cycles and merges decoding orders that produce the same bytes. Matches are mapped back through the
layers to offsets in the original text.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from panelcast.llm.decoders import DecodeBudget, SpanMapper, Span, unwrap

# Kind reported for a span that may contain secrets but was not scanned, because decoding it would exceed the budget.
UNDECODED = "unopened"

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class SecretPattern(NamedTuple):
    """Detection rule: reports ``group`` of each leftmost, non-overlapping match if at least ``min_length`` bytes long.

    With ``whole_match``, the length check still applies to the group, but the reported span covers the full match.
    """

    kind: str
    regex: bytes
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


STANDARD_PATTERNS = (
    SecretPattern(
        "assign",
        rb"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", rb"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", rb"[0-9a-f]{16,}"),
)


class SecretMatch(NamedTuple):
    """The location of a secret in a text, with its ``encodings`` listed outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


_SECRETS_TYPE = pa.list_(
    pa.struct(
        zip(
            SecretMatch._fields,
            (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())),
        )
    )
)


class _Trail(NamedTuple):
    """A layer's lineage: the decoding step that produced it, linked to that of its parent layer."""

    encoding: str
    origin: SpanMapper
    outer: "_Trail | None"


@dataclass(frozen=True)
class SecretScanner:
    """Scans text for secret patterns within a decoding budget.

    Nesting depth is unlimited. To guard against decompression bombs, the total size of a text's decoded layers is
    capped at ``spare_bytes`` plus ``growth`` times the text size. Content over the budget is never assumed clean: it is
    reported as a span of kind ``unopened``.
    """

    patterns: tuple[SecretPattern, ...] = STANDARD_PATTERNS
    spare_bytes: int = 32 << 20
    growth: int = 32

    def scan(self, text: bytes) -> list[SecretMatch]:
        """Return secrets with their byte offsets and shortest encoding chains, sorted by start, kind and end."""
        kinds = [*(pattern.kind for pattern in self.patterns), UNDECODED]
        matches: dict[tuple[int, int, int], SecretMatch] = {}
        for content, lineage, within_budget in _iter_decoded_layers(
            text, DecodeBudget(self.spare_bytes + self.growth * len(text))
        ):
            for kind_index, span in (
                self._matches(content)
                if within_budget
                else [(len(self.patterns), (0, len(content)))]
            ):
                start, end = _to_source_span(span, lineage)
                matches.setdefault(
                    (start, kind_index, end),
                    SecretMatch(
                        kinds[kind_index], start, end, _get_encoding_chain(lineage)
                    ),
                )
        return [matches[key] for key in sorted(matches)]

    def _matches(self, content: bytes) -> Iterator[tuple[int, Span]]:
        for kind_index, pattern in enumerate(self.patterns):
            for match in re.finditer(pattern.regex, content):
                start, end = match.span(pattern.group)
                if end - start >= max(pattern.min_length, 1):
                    yield kind_index, (
                        match.span() if pattern.whole_match else (start, end)
                    )


def find_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    text_col: str = "text",
) -> DataFrame:
    """Add or replace a ``secrets`` column listing the matches in each row's full text, never the secret values.

    Each match has ``kind``, ``start`` and exclusive ``end`` offsets in code points, and ``encodings`` (empty for
    plaintext). An encoded secret spans the characters that encode it; a compressed one spans its entire stream. Matches
    are sorted by start, pattern order and end. Null and empty texts have no matches. Results depend only on the text,
    so nulls in other columns and duplicate rows have no effect. Empty input returns an empty DataFrame, and no shuffle
    is required.
    """

    @F.arrow_udf(from_arrow_type(_SECRETS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _to_code_point_offsets(scanner.scan(text), text)
                for text in _iter_text_bytes(texts)
            ],
            _SECRETS_TYPE,
        )

    return documents.withColumn("secrets", scan_batch(documents[text_col]))


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    marker: str = "[SECRET]",
    text_col: str = "text",
) -> DataFrame:
    """Replace each span reported by ``find_secrets`` with ``marker``, merging overlaps. Null text stays null."""

    def redact_text(text: bytes) -> bytes | None:
        segments, cursor = [], 0
        for secret in scanner.scan(text):
            if secret.start >= cursor:
                segments.append(text[cursor : secret.start])
            cursor = max(cursor, secret.end)
        return marker.encode().join([*segments, text[cursor:]]) if segments else None

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(redact_text, _iter_text_bytes(texts))), pa.string())

    return documents.withColumn(
        text_col, F.coalesce(redact_batch(documents[text_col]), documents[text_col])
    )


def _iter_decoded_layers(
    text: bytes, budget: DecodeBudget
) -> Iterator[tuple[bytes, _Trail | None, bool]]:
    """Yield each distinct layer, outermost first, with its lineage and whether it fit within the budget."""
    queue, seen = deque([(text, None)]), set()
    while queue:
        content, lineage = queue.popleft()
        yield content, lineage, True
        for encoding, decoded, span_mapper in unwrap(content, budget):
            child_lineage = _Trail(encoding, span_mapper, lineage)
            dedup_key = xxhash.xxh3_128_digest(decoded), _to_source_span(
                (0, len(decoded)), child_lineage
            )
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if budget.take(len(decoded)):
                queue.append((decoded, child_lineage))
            else:
                yield decoded, child_lineage, False


def _iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def _iter_outer_layers(lineage: _Trail | None) -> Iterator[_Trail]:
    while lineage is not None:
        yield lineage
        lineage = lineage.outer


def _to_source_span(span: Span, lineage: _Trail | None) -> Span:
    for step in _iter_outer_layers(lineage):
        span = step.origin(*span)
    return span


def _get_encoding_chain(lineage: _Trail | None) -> list[str]:
    return [step.encoding for step in _iter_outer_layers(lineage)][::-1]


def _to_code_point_offsets(
    secrets: Sequence[SecretMatch], text: bytes
) -> list[SecretMatch]:
    byte_offsets = sorted(
        {0, *(secret.start for secret in secrets), *(secret.end for secret in secrets)}
    )
    char_counts = (
        len(text[start:end].translate(None, _CONTINUATION_BYTES))
        for start, end in pairwise(byte_offsets)
    )
    char_offsets = dict(zip(byte_offsets, accumulate(char_counts, initial=0)))
    return [
        secret._replace(start=char_offsets[secret.start], end=char_offsets[secret.end])
        for secret in secrets
    ]
