"""Deduplicate passages across a corpus using content-defined chunking of lines.

Each pair of adjacent lines (a *seam*) gets a rolling hash that depends only on those two lines, so a passage is split
at the same seams wherever it appears. A seam is a chunk boundary if its hash is a multiple of the chunk length, or if
it occurs only once in the corpus. No duplicate chunk can span a unique seam, and splitting there separates the first
and last lines of a passage from the unique text around it (following Kruus, Ungureanu and Dubnicki 2010).
If the surrounding text also repeats, as in a duplicated document, there is no such boundary, so each chunk is also
looked up at every occurrence of its first seam.

Unwrapped text has a whole paragraph on one line with no seams inside it, so a long line is also a chunk by itself.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.llm.frames import (
    document_key,
    select_keyed_texts,
    let,
    materialize_lookup_table,
)
from panelcast.runtime import materialize

# Number of lines covered by each kind of hash.
LINE, SEAM = 1, 2


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking.

    Within a repeated passage, about one seam in ``chunk_lines`` is a boundary. If none occurs, as in a run of identical
    lines, one is forced, which caps chunks at ``max_lines`` lines and bounds the work per line. A chunk needs at least
    ``min_chars`` characters, and either two non-blank lines or one line of more than ``passage_words`` words.
    """

    chunk_lines: int = 4
    min_chars: int = 20
    passage_words: int = 50
    max_lines: int = 16

    def __post_init__(self) -> None:
        if not 2 <= self.chunk_lines < self.max_lines or self.passage_words < 0:
            raise ValueError("Need 2 <= chunk_lines < max_lines and passage_words >= 0")

    def substance(self, line: Column) -> Column:
        """Return a line's weight toward the two-line minimum: 0 if blank, 2 if over ``passage_words`` words, else 1."""
        word_threshold = self.passage_words
        is_passage = (F.octet_length(line) > 2 * word_threshold) & line.rlike(
            rf"^\s*+(?:\S++\s++){{{word_threshold}}}+\S"
        )
        return F.when(is_passage, 2).when(line.rlike(r"\S"), 1).otherwise(0)


def remove_repeated_chunks(
    documents: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate chunks from the texts, keeping the first occurrence by id and then line number.

    Hashes only identify candidates: a chunk is removed only if it is byte-identical to its first occurrence.
    Occurrences may overlap, so a long run of identical lines is reduced to its first line. Texts are split on line
    feeds, and the remaining lines are rejoined with line feeds.

    Returns every row with all its columns, the cleaned text, ``removed_chunks``, ``removed_lines`` and ``kept_in``, the
    id of the document that retains the row's longest removed chunk. Existing columns with these names are replaced.
    Overlapping chunks count as one.

    Null and empty texts are unchanged, long texts are never truncated, and a text with every line removed becomes
    empty. Rows with the same id and text are treated as one document and get identical results. Null ids sort first,
    and different texts with the same id are ordered by hash. Empty input produces empty output.
    """
    texts = select_keyed_texts(documents, id_col, text_col)
    removals = find_spans_to_remove(texts, chunk_places(texts, config))
    removals = materialize_lookup_table(
        removals.select("key", "spans", F.col("keeper.id").alias("kept_in")),
        "repeated-chunks",
    )

    documents = documents.drop("removed_chunks", "removed_lines", "kept_in")
    joined = documents.join(
        removals, document_key(documents, id_col, text_col) == removals["key"], "left"
    )
    line_count = F.array_size(_line_numbers(removals["spans"]))
    seam_spans = F.transform(
        removals["spans"], lambda span: span.withField("lines", span["lines"] - 1)
    )
    seam_count = F.array_size(
        _line_numbers(F.filter(seam_spans, lambda span: span["lines"] > 0))
    )
    output_cols = {
        text_col: remove_spans(documents[text_col], removals["spans"]),
        "removed_chunks": F.coalesce(line_count - seam_count, F.lit(0)),
        "removed_lines": F.coalesce(line_count, F.lit(0)),
    }
    return joined.withColumns(output_cols).drop(removals["key"], removals["spans"])


def chunk_places(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Find candidate chunk occurrences by hash: ``key``, ``first`` line, ``chunk`` hash and length in ``lines``."""
    repeated = materialize(_repeated_hashes(texts, config).distinct(), "repeated-seams")
    chunks = materialize_lookup_table(
        _find_distinct_chunks(repeated, config), "distinct-chunks"
    )
    lengths = materialize_lookup_table(
        chunks.groupBy("rolling").agg(F.collect_set("lines").alias("lengths")),
        "chunk-lengths",
    )

    def get_hash_at(offset: int) -> Column:
        is_contiguous = (
            F.lead("line", offset).over(_line_order_window()) == F.col("line") + offset
        )
        return F.when(
            is_contiguous, F.lead("rolling", offset).over(_line_order_window())
        )

    lookahead_hashes = F.array(
        "rolling", *map(get_hash_at, range(1, config.max_lines - 1))
    )
    starts = repeated.join(lengths, "rolling", "left").withColumn(
        "ahead", lookahead_hashes
    )
    chunk_hash = F.xxhash64(F.expr("slice(ahead, 1, lines - width + 1)")).alias("chunk")
    candidates = starts.withColumn("lines", F.explode("lengths")).select(
        "key", F.expr("line AS first"), "lines", chunk_hash
    )
    return materialize(
        candidates.join(chunks, ["chunk", "lines"], "left_semi"), "chunk-places"
    )


def find_spans_to_remove(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the duplicate ``spans`` per affected ``key``, and ``keeper``, the key of the text retaining the longest.

    When several duplicates start on the same line, only the longest is compared, since it covers the others.
    """
    position = F.struct("key", "first")
    first_occurrences = occurrences.groupBy("chunk").agg(
        F.min(position).alias("kept"), F.count("*").alias("places")
    )
    candidates = occurrences.join(
        materialize_lookup_table(first_occurrences.where("places > 1"), "first-places"),
        "chunk",
    ).where(position != F.col("kept"))
    longest = candidates.groupBy("key", "first").agg(
        F.max(F.struct("lines", "chunk", "kept")).alias("longest")
    )
    unpivot_expr = "stack(2, key, first, false, longest.kept.key, longest.kept.first, true) AS (key, first, is_first)"
    spans_by_key = longest.selectExpr(
        unpivot_expr, "longest.lines", "longest.chunk"
    ).groupBy("key")
    spans = spans_by_key.agg(
        F.collect_set(F.struct("first", "lines", "chunk", "is_first")).alias("spans")
    )
    chunks = materialize(
        _extract_span_contents(
            texts.join(materialize_lookup_table(spans, "chunk-spans"), "key")
        ),
        "chunks",
    )

    # Materialize both join sides so adaptive query execution can split partitions skewed by a hot chunk.
    originals = chunks.where("is_first").selectExpr("chunk", "content", "key AS keeper")
    originals = materialize(originals.dropDuplicates(["chunk"]), "first-chunks")
    duplicates = chunks.where("NOT is_first").join(
        originals.hint("shuffle_hash"), ["chunk", "content"]
    )
    original_key = F.max(F.struct(F.length("content"), "keeper"))["keeper"].alias(
        "keeper"
    )
    return duplicates.groupBy("key").agg(
        F.collect_set(F.struct("first", "lines")).alias("spans"), original_key
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the lines of ``text`` covered by ``spans``, which may overlap or be null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), _line_numbers(spans)
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(spans.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def _repeated_hashes(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return repeated seams and long lines as ``key``, first ``line``, ``width`` in lines and ``rolling`` hash.

    ``chars`` and ``substance`` describe the first line; the ``next_``-prefixed columns describe the second.
    """

    def compute_line_stats(line: Column) -> Column:
        sizes = F.length(line).alias("chars"), config.substance(line).alias("substance")
        return F.struct(F.xxhash64(line).alias("hash"), *sizes)

    def build_entry(
        index: Column,
        width: int,
        rolling_hash: Column,
        stats: Column,
        next_stats: Column | None = None,
    ) -> Column:
        names = "chars", "substance"
        sizes = [stats[name].alias(name) for name in names]
        sizes += [
            (F.lit(0) if next_stats is None else next_stats[name]).alias(f"next_{name}")
            for name in names
        ]
        return F.struct(
            index.alias("line"),
            F.lit(width).alias("width"),
            rolling_hash.alias("rolling"),
            *sizes,
        )

    def build_entries(lines: Column) -> Column:
        def build_seam_entry(stats: Column, index: Column) -> Column:
            rotated = F.shiftleft(stats["hash"], 1).bitwiseOR(
                F.shiftrightunsigned(stats["hash"], 63)
            )
            return build_entry(
                index,
                SEAM,
                rotated.bitwiseXOR(lines[index + 1]["hash"]),
                stats,
                lines[index + 1],
            )

        long_lines = F.transform(
            lines,
            lambda stats, index: F.when(
                stats["substance"] > 1, build_entry(index, LINE, stats["hash"], stats)
            ),
        )
        return F.concat(
            F.transform(F.slice(lines, 1, F.array_size(lines) - 1), build_seam_entry),
            F.array_compact(long_lines),
        )

    # Compute the flag first: selecting it alongside the generator would copy the text into every generated row.
    flagged = texts.withColumn("has_seams", F.col("text").contains("\n"))
    hashed = flagged.select(
        "key",
        "has_seams",
        F.inline(
            let(F.transform(F.split("text", "\n"), compute_line_stats), build_entries)
        ),
    )
    hashed = materialize(hashed, "line-hashes")
    # Exact duplicate texts share all their seams, which is enough to remove a line that repeats only across them.
    use_fingerprint = (F.col("width") == LINE) & F.col("has_seams")
    position_hash = F.when(
        use_fingerprint, F.xxhash64("key.fingerprint", "line")
    ).otherwise(F.xxhash64("key", "line"))
    repeat_flags = hashed.groupBy("rolling").agg(
        (F.min(position_hash) != F.max(position_hash)).alias("repeats")
    )
    repeated = materialize_lookup_table(
        repeat_flags.where("repeats").select("rolling"), "repeated-hashes"
    )
    return hashed.drop("has_seams").join(repeated, "rolling")


def _find_distinct_chunks(repeated: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Build distinct chunks from long lines and seam runs: ``chunk`` hash, first ``rolling`` hash and ``lines``."""
    line_window = _line_order_window()
    is_seam = F.col("width") == SEAM
    is_candidate = is_seam & (F.pmod("rolling", F.lit(config.chunk_lines)) == 0)
    is_interior = (
        F.lead("line").over(line_window) - F.lag("line").over(line_window) == 2
    )
    is_boundary = F.coalesce(
        is_candidate & is_interior & ~F.lag(is_candidate).over(line_window),
        F.lit(False),
    )
    entries = repeated.withColumn("cut", is_boundary).where("NOT cut")
    entries = entries.withColumn(
        "run",
        F.col("line") - F.when(is_seam, F.row_number().over(line_window)).otherwise(0),
    )

    # Never force a boundary at the last seam of a run, as that would leave a single trailing line.
    run_window = _line_order_window("run")
    stride = config.max_lines - 1
    entries = entries.withColumns(
        {
            "number": F.row_number().over(run_window),
            "is_last": F.lead("line").over(run_window).isNull(),
        }
    )
    entries = entries.where(f"number % {stride} > 0 OR is_last").withColumn(
        "piece", F.expr(f"(number - 1) DIV {stride}")
    )
    ordered_hashes = F.sort_array(F.collect_list(F.struct("line", "rolling")))[
        "rolling"
    ]
    chunks = entries.groupBy("key", "width", "run", "piece").agg(
        F.xxhash64(ordered_hashes).alias("chunk"),
        ordered_hashes[0].alias("rolling"),
        F.expr("int(count(*) + width - 1) AS lines"),
        F.expr("sum(chars) + max_by(next_chars, line) + count(*) + width - 2 AS chars"),
        F.expr("sum(substance) + max_by(next_substance, line) AS substance"),
    )
    eligible_chunks = chunks.where(f"substance >= 2 AND chars >= {config.min_chars:d}")
    return eligible_chunks.select("chunk", "rolling", "lines").distinct()


def _extract_span_contents(texts: DataFrame) -> DataFrame:
    """Explode each text's ``spans`` into one row per span, with its ``content``."""

    def attach_span_lines(lines: Column) -> Column:
        return F.transform(
            "spans",
            lambda s: s.withField("held", F.slice(lines, s["first"] + 1, s["lines"])),
        )

    # The slices only reference the lines. Bytes are copied after the generator, one span at a time.
    chunks = texts.select(
        "key", F.inline(let(F.split("text", "\n"), attach_span_lines))
    )
    return chunks.withColumn("content", F.array_join("held", "\n")).drop("held")


def _line_order_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy("key", "width", *partition_cols).orderBy("line")


def _line_numbers(spans: Column) -> Column:
    line_ranges = F.transform(
        spans, lambda span: F.sequence(span["first"], span["first"] + span["lines"] - 1)
    )
    return F.array_distinct(F.flatten(line_ranges))
