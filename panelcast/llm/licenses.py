"""Detect each file's license from its own notices or from the nearest license file up the directory tree."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.frames import (
    join_findings,
    select_keyed_texts,
    let,
    materialize_lookup_table,
)
from panelcast.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from panelcast.runtime import materialize, create_small_df

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[sc]e|copying|copyright)([-_][^/.]*+(\.\d++)?)?(\.(txt|md|rst|lesser))?$"
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]|copyright|rights\W++reserved|permission|redistribut|public\W++domain|commons|\bcc\W*+(by|0)"
    r"|ed\W++under"
)
LINE_COMMENTS_PATTERN = (
    r"(?m)^[ \t]*+(//|--|::|\.\.|[#;%!*'\"]|(?i:rem|dnl)\b).*+(?:\R[ \t]*+\1.*+)*+"
)
BLOCK_COMMENT_PATTERN = (
    r"(?s)/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|(\"{3}|'{3}).*?(?:\1|\z)"
)
LINE_PREFIX_PATTERN = r"(?m)^[^\p{L}\p{N}\n]++"
SENTENCE_END_PATTERN = r"(?<=\w\w[.!?])\s++(?=\p{Lu})"
TERM_PATTERN = r"\p{L}++|[0-9]++(?:\.[0-9]++)*+"

# Matches phrases that declare a license, whether or not the license is a known one.
LICENSE_STATEMENT_PATTERN = (
    r"(?i)licen[sc]ed\W++(to\W++you\W++)?under\W++(?-i:the\W++)?(?-i:\p{Lu})"
    r"|((licen[sc]ed|released|distributed|published|available)\W++under|terms\W++of|governed\W++by)"
    r"[^.]{0,120}licen[sc]e"
)
_SPDX_ID_PATTERN = r"\(*+\w(?:[\w.+-]*[\w+])?\)*+"
SPDX_TAG_PATTERN = rf"SPDX-License-Identifier:[ \t]*+({_SPDX_ID_PATTERN}(?: ++(?i:OR|AND|WITH) ++{_SPDX_ID_PATTERN})*+)"
VERSION_SUFFIX_PATTERN = r"-only\b|-or-later\b|\+"
SPDX_OPERATOR_PATTERN = r"(?i) ++WITH ++\S++| ++(OR|AND) ++|[()]"

# Parts of a license file that are not license terms: copyright lines and the date in the title.
COPYRIGHT_LINE_PATTERN = r"(?m)^\W*+Copyright\b.*+"
DATE = r"(\d++ )?\p{L}++ \d{4}\b(?s:.*+)"

# Titles need a stricter threshold than notices: they are short, and a single word can change the license.
MIN_TITLE_COSINE = 0.95


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_cosine: float = 0.65,
    path_col: str = "path",
    text_col: str = "text",
    cue: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Detect each file's license by TF-IDF cosine similarity of its notices to ``templates`` (``license``, ``text``).

    SPDX tags take precedence, and expressions such as ``MIT OR Apache-2.0`` are preserved. Otherwise the full text is
    searched for a header using the ``cue`` regex, which defaults to licensing keywords. Each matching sentence,
    paragraph and comment block is compared in full, regardless of line wrapping. Matching lines are also compared, both
    individually and concatenated. A license file, such as ``LICENSE`` or ``COPYING.md``, may quote other licenses, so
    only its full text and its title are compared.

    A template is a candidate if the text contains all of its numbers and at least one of its most distinctive words.
    The most similar candidate is selected. Any grant outranks a bare "all rights reserved", and ties are broken by
    identifier. The default templates cover the names, notices and grants of twenty common licenses; pass full texts to
    detect more. An unrecognized license file, tag or license statement yields ``NOASSERTION``. Only files that declare
    no license inherit one, from the nearest enclosing directory that has a license file.

    Returns every row with ``license``, ``cosine``, ``license_origin`` (``header``, ``license_file``, ``inherited`` or
    ``none``) and ``license_path``, the file that declares the license. Existing columns with these names are replaced.
    A null or empty text can only inherit, and a null path cannot inherit. Duplicate rows get identical results, and
    different texts with the same path are evaluated separately. Paths are not normalized, except that empty segments
    are ignored. Empty input produces empty output.
    """
    if templates is None:
        templates = create_small_df(
            files.sparkSession, standard_templates(), "license string, text string"
        )
    parsed_files = materialize(
        _with_passages(select_keyed_texts(files, path_col, text_col), cue),
        "license-passages",
    )
    matches = _match_templates(parsed_files, templates, min_cosine).unionByName(
        _match_spdx_tags(parsed_files, templates)
    )
    matches = matches.groupBy("key").agg(_best_match("license", "cosine"))

    declared = (
        parsed_files.select("key", "directory", "is_license_file")
        .distinct()
        .join(matches, "key", "left")
    )
    fallback_license = F.when(F.col("is_license_file"), F.lit(UNRECOGNISED))
    declared = declared.withColumns(
        {
            "license": F.coalesce("best.license", fallback_license),
            "cosine": F.col("best.cosine"),
        }
    )
    declared = materialize(
        declared.drop("best").withColumn("license_path", F.col("key.id")),
        "own-licenses",
    )

    resolved = declared.join(
        materialize_lookup_table(
            _resolve_inherited_licenses(declared), "inherited-licenses"
        ),
        "directory",
        "left",
    ).selectExpr(
        "key",
        "IF(license IS NULL, inherited, struct(license, cosine, license_path)) AS found",
        """CASE WHEN is_license_file THEN 'license_file' WHEN license IS NOT NULL THEN 'header' ELSE 'inherited' END
           AS license_origin""",
    )
    # Most files have a finding, so use a shuffle hash join instead of broadcasting the findings.
    findings = (
        resolved.where("found IS NOT NULL")
        .select("key", "found.*", "license_origin")
        .hint("shuffle_hash")
    )
    return join_findings(
        files, path_col, text_col, findings, {"license_origin": F.lit("none")}
    )


def _match_templates(
    parsed_files: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return ``key``, ``license`` and ``cosine`` per passage or title that matches a template or declares a license."""
    threshold = F.when(
        F.col("text") == F.col("title"), max(min_cosine, MIN_TITLE_COSINE)
    ).otherwise(min_cosine)
    passages = parsed_files.select(
        "key",
        "title",
        F.explode(F.array_append("passages", F.col("title"))).alias("text"),
    )
    passages = passages.where("text != ''").withColumns(
        {"passage": F.sha2("text", 256), "least": threshold}
    )
    distinct_passages = materialize(
        passages.select("passage", "text").dropDuplicates(["passage"]),
        "distinct-passages",
    )
    candidates = _compute_cosine_similarities(distinct_passages, templates).where(
        F.col("cosine") >= min_cosine
    )
    fallbacks = distinct_passages.where(
        F.col("text").rlike(LICENSE_STATEMENT_PATTERN)
    ).select("passage", F.lit(UNRECOGNISED).alias("license"))
    matches = (
        candidates.unionByName(fallbacks, allowMissingColumns=True)
        .groupBy("passage")
        .agg(_best_match("license", "cosine"))
    )
    matched_passages = passages.join(
        materialize_lookup_table(matches, "passage-licenses"), "passage"
    )
    return matched_passages.where("coalesce(best.cosine >= least, true)").select(
        "key", "best.*"
    )


def _match_spdx_tags(parsed_files: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``key``, ``license`` and ``cosine`` for each file with an SPDX ``tag``.

    The license is ``NOASSERTION`` unless every identifier in the tag has a template.
    """
    known_licenses = templates.select(
        F.lower("license").alias("identifier"), F.lit(True).alias("is_known")
    ).distinct()
    identifiers = F.explode(
        F.array_remove(F.split(F.lower("tag"), SPDX_OPERATOR_PATTERN), "")
    ).alias("identifier")
    tag_licenses = parsed_files.select("key", "tag", identifiers).join(
        materialize_lookup_table(known_licenses, "known-licenses"), "identifier", "left"
    )
    tags = tag_licenses.groupBy("key", "tag").agg(
        F.expr("count(is_known) = count(*) AS is_known")
    )
    return tags.selectExpr(
        "key",
        f"IF(is_known, tag, '{UNRECOGNISED}') AS license",
        "IF(is_known, 1D, NULL) AS cosine",
    )


def _with_passages(files: DataFrame, cue: str) -> DataFrame:
    """Replace ``text`` with ``directory`` (path segments), ``is_license_file``, ``tag``, ``title`` and ``passages``."""

    def filter_by_cue(parts: Column) -> Column:
        return F.filter(parts, lambda part: part.rlike(cue))

    def extract_line_passages(lines: Column) -> Column:
        sentences = F.flatten(
            F.transform(
                lines, lambda line: filter_by_cue(F.split(line, SENTENCE_END_PATTERN))
            )
        )
        return F.array_append(sentences, F.array_join(lines, "\n"))

    def extract_sentence_passages(sentences: Column) -> Column:
        """Return the sentences matching ``cue``, their concatenation, and their full span plus the next sentence."""

        def slice_span(positions: Column) -> Column:
            return F.slice(
                sentences,
                F.array_min(positions),
                F.array_max(positions) - F.array_min(positions) + 2,
            )

        positions = F.transform(
            sentences, lambda sentence, i: F.when(sentence.rlike(cue), i + 1)
        )
        passages = let(
            filter_by_cue(sentences),
            lambda matches: F.array_append(matches, F.array_join(matches, " ")),
        )
        return F.array_append(passages, F.concat_ws(" ", let(positions, slice_span)))

    def extract_block_passages(comments: Column) -> Column:
        stripped = F.transform(
            F.array_append(comments, text),
            lambda block: F.regexp_replace(block, LINE_PREFIX_PATTERN, ""),
        )
        paragraphs = F.array_distinct(
            filter_by_cue(
                F.flatten(
                    F.transform(stripped, lambda block: F.split(block, r"\n{2,}+"))
                )
            )
        )
        passages = F.transform(
            paragraphs,
            lambda paragraph: F.array_append(
                let(
                    F.split(paragraph, SENTENCE_END_PATTERN), extract_sentence_passages
                ),
                paragraph,
            ),
        )
        return F.concat(comments, F.flatten(passages))

    def build_spdx_expression(tags: Column) -> Column:
        terms = F.transform(
            tags,
            lambda tag: F.when(
                tag.contains(" "), F.format_string("(%s)", tag)
            ).otherwise(tag),
        )
        return F.when(F.size(tags) > 1, F.array_join(terms, " AND ")).otherwise(
            F.get(tags, 0)
        )

    path = F.col("key.id")
    text = F.coalesce("text", F.lit(""))
    tags = F.transform(
        F.regexp_extract_all(text, F.lit(SPDX_TAG_PATTERN)),
        lambda t: F.regexp_replace(t, VERSION_SUFFIX_PATTERN, ""),
    )
    dir_segments = let(
        F.split(path, "/"),
        lambda segments: F.slice(segments, 1, F.array_size(segments) - 1),
    )
    metadata_cols = {
        "directory": F.array_remove(dir_segments, ""),
        "is_license_file": F.coalesce(path.rlike(LICENSE_FILE_PATTERN), F.lit(False)),
        "tag": F.when(
            text.contains("SPDX"), let(F.array_distinct(tags), build_spdx_expression)
        ),
    }
    comments = filter_by_cue(
        F.concat(
            *(
                F.regexp_extract_all(text, F.lit(pattern), 0)
                for pattern in (LINE_COMMENTS_PATTERN, BLOCK_COMMENT_PATTERN)
            )
        )
    )
    headers = F.array_distinct(
        F.concat(
            let(filter_by_cue(F.split(text, "\n")), extract_line_passages),
            let(comments, extract_block_passages),
        )
    )
    use_full_text = F.expr("is_license_file AND tag IS NULL")
    title = F.regexp_replace(F.get(_split_paragraphs(text), 0), DATE, "")
    passage_cols = {
        "passages": F.when(use_full_text, F.array(_strip_boilerplate(text))).when(
            F.col("tag").isNull() & text.rlike(cue), headers
        ),
        "title": F.when(use_full_text & (title != _strip_boilerplate(text)), title),
    }
    return files.withColumns(metadata_cols).withColumns(passage_cols).drop("text")


def _split_paragraphs(text: Column) -> Column:
    return F.array_remove(
        F.split(F.regexp_replace(text, COPYRIGHT_LINE_PATTERN, ""), r"\A\s++|\n\s*\n"),
        "",
    )


def _strip_boilerplate(text: Column) -> Column:
    """Remove copyright lines and the uppercase warranty disclaimer that most licenses share."""
    paragraphs = F.filter(
        _split_paragraphs(text),
        lambda paragraph: ~paragraph.contains("WARRANT")
        | (paragraph != F.upper(paragraph)),
    )
    return F.array_join(paragraphs, "\n")


def _term_frequencies(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Compute the sublinear ``tf`` of each ``term``, normalizing variants such as "licence", "v2" and "2.0"."""
    text = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    text = F.regexp_replace(
        F.regexp_replace(text, r"(\bv\.? ?|v)(?=[0-9])", " version "),
        r"(?<=[0-9])\.0\b",
        "",
    )
    terms = texts.select(
        *key_cols,
        F.explode(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)).alias("term"),
    )
    return terms.groupBy(*key_cols, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _compute_cosine_similarities(
    passages: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return ``passage``, ``license`` and ``cosine`` for each pair of passage and candidate template.

    IDF is computed over the template licenses, so a file's result does not depend on the rest of the corpus. A template
    is a candidate if the passage contains all of its numbers and at least one of its highest-IDF words.
    """
    templates = (
        templates.select("license", "text")
        .dropna()
        .distinct()
        .withColumn("template", F.xxhash64("text"))
    )
    cleaned_text = let(
        _strip_boilerplate(F.col("text")),
        lambda stripped: F.when(stripped != "", stripped).otherwise(F.col("text")),
    )
    templates = templates.withColumn("text", cleaned_text)
    terms = materialize(
        _term_frequencies(templates, "license", "template"), "template-terms"
    )
    num_licenses = terms.select("license").distinct().count()
    doc_frequencies = materialize_lookup_table(
        terms.groupBy("term").agg(F.count_distinct("license").alias("users")),
        "term-usage",
    )

    def compute_normalized_tfidf(frequencies: DataFrame, *key_cols: str) -> DataFrame:
        weight = F.col("tf") * (
            1 + F.log((1 + num_licenses) / (1 + F.coalesce("users", F.lit(0))))
        )
        norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*key_cols)))
        return (
            frequencies.join(doc_frequencies, "term", "left")
            .select("*", (weight / norm).alias("weight"))
            .drop("tf")
        )

    template_window = Window.partitionBy("license", "template")
    is_number = F.col("term").rlike("^[0-9]")
    min_doc_frequency = F.min(F.when(~is_number, F.col("users"))).over(template_window)
    required_term_cols = {
        "numbers": F.count_if(is_number).over(template_window),
        "tells": ~is_number & (F.col("users") == min_doc_frequency),
    }
    template_vectors = (
        compute_normalized_tfidf(terms, "license", "template")
        .withColumns(required_term_cols)
        .withColumnRenamed("weight", "known_weight")
    )
    passage_vectors = compute_normalized_tfidf(
        _term_frequencies(passages, "passage"), "passage"
    )
    pairs = passage_vectors.join(
        materialize_lookup_table(template_vectors, "template-vectors"), "term"
    ).groupBy("passage", "license", "template")
    # Round so that floating-point summation order cannot affect tie-breaking.
    cosine = F.round(F.sum(F.col("weight") * F.col("known_weight")), 9).alias("cosine")
    has_required_terms = (
        F.bool_or("tells") & (F.count_if(is_number) == F.max("numbers"))
    ).alias("agrees")
    return (
        pairs.agg(cosine, has_required_terms)
        .where("agrees")
        .select("passage", "license", "cosine")
    )


def _best_match(*columns: str) -> Column:
    sort_key = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED,
        -F.coalesce("cosine", F.lit(0.0)),
        *columns,
    )
    return F.min_by(F.struct(*columns), sort_key).alias("best")


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the license each ``directory`` inherits from its nearest license file, resolving each directory once."""
    licensed_dirs = files.where("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    licensed_dirs = materialize_lookup_table(
        licensed_dirs.agg(_best_match("license", "cosine", "license_path")),
        "licensed-directories",
    )
    directories = files.select("directory").dropna().distinct()
    depths = directories.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size("directory")))
    )
    ancestors = depths.withColumn(
        "ancestor", F.slice("directory", 1, F.col("depth"))
    ).join(licensed_dirs, "ancestor")
    return ancestors.groupBy("directory").agg(
        F.max_by("best", "depth").alias("inherited")
    )
