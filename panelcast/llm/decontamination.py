"""Detects benchmark contamination in a corpus, including items whose numbers, names or units have been changed.

Items and documents are reduced to templates, whose windows are hash-joined. Windows that match at the same relative
offset between item and document form an *alignment*. It counts only if its slots are consistent: a value that the item
repeats must be replaced by the same value throughout, and distinct values must stay distinct.

Each text is tokenized into two views. The case-insensitive view finds copies in any letter case, and substituted names
with the same word count. The other finds names of any length. Views are expensive and contamination is rare, so a
prefilter compares only each window's template hash (``outline``). Matching windows have equal template hashes, so the
prefilter has no false negatives.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import (
    join_findings,
    document_key,
    select_keyed_texts,
    materialize_lookup_table,
)
from panelcast.llm.slot_templates import (
    BY_NAMES,
    NAME,
    token_code,
    is_name,
    is_number_or_unit,
    clear_name_flag,
    with_codes,
    with_views,
)
from panelcast.runtime import materialize

# Bloom filter size, in rows of 64 bits.
BLOOM_FILTER_CAPACITY = 1 << 20

# A window's *form* determines how it is hashed. A non-negative form is a bit mask of the names treated as slots. A
# slot-only window would match every table, so it is hashed literally, or anchored to the nearest fixed word on either
# side.
LITERAL, TIED_LEFT, TIED_RIGHT = -1, -2, -3

# Bounds the number of possible masks.
MAX_WINDOW_WORDS = 16


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding that a document contains a benchmark item.

    Consistent windows of ``window_words`` must cover ``enough_words`` of the item, or the fraction ``enough_share``.
    An item shorter than a window must match in full, and one shorter than ``least_words`` must also keep its values.
    ``consistency`` is the minimum ratio of distinct slot values, on either side, to distinct replacements; below 1 it
    tolerates values that are equal by chance. Slots alone would match any row of any table, so changed values count
    only if the match has at least ``least_fixed`` non-slot words.
    """

    window_words: int = 8
    enough_words: int = 13
    enough_share: float = 0.8
    least_words: int = 5
    consistency: float = 0.8
    least_fixed: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.least_words <= self.window_words <= MAX_WINDOW_WORDS:
            raise ValueError(
                f"Need 1 <= least_words <= window_words <= {MAX_WINDOW_WORDS}"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Match each document's full text against ``benchmark`` (``item_id``, ``text``), ignoring case and punctuation.

    Returns every row with ``contaminated`` and ``n_items``, plus the best-covered item's ``item_id``, ``coverage``
    (the fraction of its words matched) and ``reparameterised`` (whether that relies on a changed slot value). These
    overwrite columns with the same names. Ties go to the smallest item id, and items are deduplicated by text.

    Items of any length are matched, and in scripts without spaces each character is a word. Null and empty texts never
    match, on either side. Results depend only on the text, so null ids, duplicate ids and duplicate rows get no special
    treatment. An empty benchmark leaves every document clean, and an empty corpus produces empty output.
    """
    findings = materialize_lookup_table(
        _match_benchmark(
            select_keyed_texts(documents, id_col, text_col), benchmark, rule
        ),
        "leaks",
    )
    defaults = {
        "contaminated": False,
        "n_items": 0,
        "coverage": 0.0,
        "reparameterised": False,
    }
    return join_findings(
        documents,
        id_col,
        text_col,
        findings,
        {name: F.lit(value) for name, value in defaults.items()},
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the columns unchanged."""
    flagged = materialize_lookup_table(
        _match_benchmark(
            select_keyed_texts(documents, id_col, text_col), benchmark, rule
        ).select("key"),
        "leaks",
    )
    return documents.join(
        flagged,
        document_key(documents, id_col, text_col) == flagged["key"],
        "left_anti",
    )


def _match_benchmark(
    texts: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    n_verbatim = F.size(_collect_array_union("verbatim"))
    n_covered = F.when(
        F.size(_collect_array_union("fixed")) >= rule.least_fixed,
        F.size(_collect_array_union("covered")),
    ).otherwise(n_verbatim)
    per_view = (
        _aggregate_alignments(_matches(texts, benchmark, rule), rule)
        .groupBy("key", "item")
        .agg(
            n_covered.alias("covered"),
            (n_covered > n_verbatim).alias("reparameterised"),
        )
    )
    coverage = F.col("covered") / F.col("item.length")
    matched_items = per_view.where(
        (F.col("covered") >= rule.enough_words) | (coverage >= rule.enough_share)
    )
    best_match = F.min(
        F.struct(
            (-coverage).alias("rank"),
            "item.item_id",
            coverage.alias("coverage"),
            "reparameterised",
        )
    )
    findings = matched_items.groupBy("key").agg(
        F.count_distinct("item.fingerprint").alias("n_items"), best_match.alias("best")
    )
    return findings.select(
        "key", F.lit(True).alias("contaminated"), "n_items", "best.*"
    ).drop("rank")


def _matches(
    texts: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Join document windows to benchmark item windows on the window hash."""
    item_windows = materialize_lookup_table(
        _build_item_windows(benchmark, rule), "benchmark-windows"
    )
    widths, masks = item_windows.agg(
        F.collect_set(F.size("item_words")), F.collect_set("mask")
    ).first()
    widths = F.lit(sorted(widths) or [rule.window_words])

    # In title case every word looks like a name, so try every mask compatible with the text's capitalization.
    def get_candidate_masks(name_mask: Column) -> Column:
        simple_masks = F.when(name_mask == 0, F.lit([0])).when(
            F.bit_count(name_mask) == 1, F.array(F.lit(0), name_mask)
        )
        return simple_masks.otherwise(F.lit(sorted({0, *masks})))

    candidates = _suspects(texts, item_windows, widths, get_candidate_masks, rule)
    doc_windows = _windows(
        with_views(candidates), widths, get_candidate_masks, rule
    ).select("key", "place", "window", "words")
    return _bloom_filter_rows(doc_windows, item_windows, "window").join(
        item_windows, "window"
    )


def _suspects(
    texts: DataFrame,
    items: DataFrame,
    widths: Column,
    masks: Callable[[Column], Column],
    rule: ContaminationRule,
) -> DataFrame:
    """Prefilter to texts that share a template hash with an item, allowing false positives. No text is shuffled."""
    texts = texts.withColumn("key_hash", F.xxhash64("key"))
    windows = with_codes(texts.select("key_hash", "text")).select(
        "*", F.posexplode("codes").alias("place", "code")
    )
    windows = windows.withColumn("width", F.explode(widths)).where(
        "place + width <= size(codes)"
    )
    masked = windows.withColumn("names", _name_mask(rule)).withColumn(
        "mask", F.explode(masks(F.col("names")))
    )
    template_hashes = masked.where("mask = mask & names").select(
        "key_hash", _template_hash(rule).alias("outline")
    )
    hits = (
        _bloom_filter_rows(template_hashes, items, "outline")
        .distinct()
        .join(items, "outline", "left_semi")
    )
    return _bloom_filter_rows(
        texts,
        materialize(hits.select("key_hash").distinct(), "leak-suspects"),
        "key_hash",
    ).drop("key_hash")


def _build_item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Build the windows for both views of every item, treating names both as literals and as slots."""
    items = benchmark.groupBy("text").agg(
        F.min("item_id").alias("item_id"), F.xxhash64("text").alias("fingerprint")
    )
    # Some letters, such as the sharp s, do not round-trip through uppercase. trim stops Spark optimizing upper away.
    case_variants = F.expr(
        "IF(lower(trim(upper(text))) = lower(trim(text)), array(text), array(text, upper(text)))"
    )
    item = F.struct("item_id", "fingerprint", "view", F.size("words").alias("length"))
    views = (
        with_views(items.withColumn("text", F.explode(case_variants)))
        .withColumn("item", item)
        .where("item.length > 0")
    )
    widths = F.array(F.least("item.length", F.lit(rule.window_words)))
    windows = _windows(
        views,
        widths,
        lambda name_mask: F.array_distinct(F.array(F.lit(0), name_mask)),
        rule,
    )
    slot_flags = F.transform(
        "codes", lambda code, at: is_number_or_unit(code) | _is_masked(at)
    )
    anchored = windows.withColumn("slots", slot_flags).where(
        "form < 0 OR array_contains(slots, false)"
    )
    renamed = anchored.withColumnsRenamed(
        {"place": "item_place", "words": "item_words"}
    )
    return renamed.select(
        "window", "outline", "mask", "item", "item_place", "item_words", "slots"
    )


def _windows(
    views: DataFrame,
    widths: Column,
    masks: Callable[[Column], Column],
    rule: ContaminationRule,
) -> DataFrame:
    """Return one row per ``form`` of each n-gram of these widths, with its ``place``, ``words``, ``codes`` and hashes.

    ``masks`` maps an n-gram's name mask to the candidate masks to try.
    """

    def slice_window(array_col: str) -> Column:
        return F.slice(array_col, position + 1, width)

    # Generate positions per gap between fixed words, so that each row has the previous and next fixed word's index.
    position, width, form, prev_fixed, next_fixed = map(
        F.col, ("place", "width", "form", "before", "after")
    )
    gaps = views.select(
        "*",
        F.posexplode(F.array_append("fixed", F.size("words"))).alias("gap", "after"),
    )
    windows = gaps.withColumn(
        "before", F.coalesce(F.get("fixed", F.col("gap") - 1), F.lit(-1))
    )
    windows = windows.withColumn(
        "place", F.explode(F.sequence(prev_fixed + 1, next_fixed))
    )
    windows = windows.withColumn("width", F.explode(widths)).where(
        "place + width <= size(words)"
    )

    forms = F.when(width < rule.least_words, F.lit([LITERAL]))
    forms = forms.when(
        position + width <= next_fixed, F.lit([LITERAL, TIED_LEFT, TIED_RIGHT])
    )
    forms = forms.when(F.col("view") == BY_NAMES, F.array("names")).otherwise(
        masks(F.col("names"))
    )
    anchor = F.when(form == TIED_LEFT, prev_fixed).when(form == TIED_RIGHT, next_fixed)
    is_valid = F.when(form < LITERAL, anchor.between(0, F.size("words") - 1)).otherwise(
        F.expr("form <= form & names")
    )
    windows = (
        windows.withColumn("names", _name_mask(rule))
        .withColumn("form", F.explode(forms))
        .where(is_valid)
    )
    mask = F.when(form < LITERAL, F.col("names")).otherwise(F.greatest(form, F.lit(0)))
    windows = windows.withColumn("mask", mask).withColumn(
        "outline", _template_hash(rule)
    )

    template_key = F.xxhash64(
        "view", "outline", anchor - position, clear_name_flag(F.get("codes", anchor))
    )
    join_key = F.when(
        form == LITERAL, F.xxhash64("view", form, slice_window("words"))
    ).otherwise(template_key)
    return windows.withColumns(
        {
            "window": join_key,
            "words": slice_window("words"),
            "codes": slice_window("codes"),
        }
    )


def _name_mask(rule: ContaminationRule) -> Column:
    """Return the bit mask of the names in the window at ``place``."""
    return sum(
        F.when(is_name(_code_at(at)), 1 << at).otherwise(0)
        for at in range(rule.window_words)
    )


def _template_hash(rule: ContaminationRule) -> Column:
    """Hash the template of the window at ``place``, treating the names in ``mask`` as slots."""
    offsets = range(rule.window_words)
    codes = (
        F.when(_is_masked(F.lit(at)), token_code(NAME)).otherwise(
            clear_name_flag(_code_at(at))
        )
        for at in offsets
    )
    return F.xxhash64(*codes)


def _code_at(at: int) -> Column:
    return F.when(F.col("width") > at, F.get("codes", F.col("place") + at))


def _is_masked(at: Column) -> Column:
    return F.bit_get("mask", at) == 1


def _bloom_filter_rows(
    rows: DataFrame, build_side: DataFrame, hash_col: str
) -> DataFrame:
    """Drop nearly all rows whose ``hash_col`` value is not in ``build_side``, using a fixed-size Bloom filter."""
    # Unlike modulo, a bit mask cannot yield null, so the join adds no null filter that would rehash every window.
    bucket = F.col(hash_col).bitwiseAND(BLOOM_FILTER_CAPACITY - 1).alias("sieve_row")
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({hash_col}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom_filter = build_side.groupBy(bucket).agg(F.bit_or(bits).alias("sieve_bits"))
    probed = rows.select("*", bucket).join(F.broadcast(bloom_filter), "sieve_row")
    return probed.where(bits.bitwiseAND(F.col("sieve_bits")) == bits).drop(
        *bloom_filter.columns
    )


def _aggregate_alignments(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Collect the item's ``verbatim``, ``covered`` and ``fixed`` (non-slot) word positions for each alignment.

    An alignment with inconsistent slots keeps only its verbatim windows.
    """
    positions = F.expr("sequence(item_place, item_place + size(item_words) - 1)")
    word_pairs = F.arrays_zip(
        F.col("item_words").alias("old"), F.col("words").alias("new")
    )
    alignments = matches.groupBy(
        "key", "item", F.col("place") - F.col("item_place")
    ).agg(
        _collect_array_union(positions).alias("covered"),
        _collect_array_union(
            F.when(F.col("words") == F.col("item_words"), positions)
        ).alias("verbatim"),
        _collect_array_union(
            F.filter(positions, lambda _, at: ~F.col("slots")[at])
        ).alias("fixed"),
        _collect_array_union(
            F.filter(word_pairs, lambda _, at: F.col("slots")[at])
        ).alias("replacements"),
    )
    n_distinct_values = F.least(
        *(F.size(F.array_distinct(f"replacements.{side}")) for side in ("old", "new"))
    )
    is_consistent = n_distinct_values >= rule.consistency * F.size("replacements")
    covered = F.when(is_consistent, F.col("covered")).otherwise(F.col("verbatim"))
    return alignments.withColumns(
        {"covered": covered, "fixed": F.array_intersect("fixed", covered)}
    )


def _collect_array_union(arrays: Column | str) -> Column:
    """Collect the distinct elements of a group's arrays. Group size in this module is bounded by the item length."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
