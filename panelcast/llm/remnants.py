"""Line dedup as a filter on documents, with built-in functions only.

A copy loses all its lines to line dedup. A near copy loses only those it did not change, and what is left of it no
longer resembles the original, so no later search for near duplicates would find it. Such remnants are dropped here.

That takes no pairs. If two texts share some percentage of their shingles, the later one has at least that percentage of
its own from the earlier. So it is enough to know which text has each shingle first.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import to_aliased_columns
from panelcast.llm.frames import (
    document_key,
    select_keyed_texts,
    let,
    materialize_lookup_table,
)
from panelcast.llm.jaccard_join import SimilarityConfig
from panelcast.llm.line_dedup import (
    ChunkingConfig,
    chunk_places,
    find_spans_to_remove,
    remove_spans,
)
from panelcast.runtime import materialize


def deduplicate_chunks_and_documents(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Cut from ``text`` what ``remove_repeated_chunks`` cuts, in the order of ``doc_id``, and return the same columns.

    A cut can break a link of ``similarity``. So of two linked texts of which either holds a repeated chunk, the later
    always goes. A text may also go if several earlier ones of about its length make up that share of it between them,
    and if they or it hold such chunks. Remnants go before any chunk's keeper is chosen, so no passage goes with them
    that a surviving document has. A document that its cuts leave blank goes too.

    Near copies without repeated chunks stay whole, as do null and empty texts. Repeated rows share their fate, and null
    ids come first.
    """
    texts = select_keyed_texts(documents, "doc_id", "text")
    places = chunk_places(texts, chunking)
    remnants = materialize(
        _find_residual_duplicates(texts, places.select("key").distinct(), similarity),
        "remnants",
    )
    cuts = find_spans_to_remove(texts, places.join(remnants, "key", "left_anti"))
    decisions = cuts.drop("keeper").join(
        remnants.selectExpr("key", "true AS is_remnant"), "key", "full"
    )

    rows = documents.select(
        document_key(documents, "doc_id", "text").alias("key"),
        F.struct("*").alias("row"),
    )
    rest = remove_spans(F.col("row.text"), F.col("spans"))
    stays = F.col("is_remnant").isNull() & (F.col("spans").isNull() | rest.rlike(r"\S"))
    kept = rows.join(
        materialize_lookup_table(decisions, "cut-decisions"), "key", "left"
    ).where(stays)
    return kept.select(F.col("row").withField("text", rest).alias("row")).select(
        "row.*"
    )


def _find_residual_duplicates(
    texts: DataFrame, holders: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The ``key`` of each text that has too many shingles from earlier ones, if it or they are ``holders``."""
    suspects = texts.join(
        materialize_lookup_table(_suspects(texts, similarity), "suspects"),
        F.expr("key.fingerprint = node"),
    )
    serial = F.monotonically_increasing_id().alias("serial")
    sets = materialize(
        suspects.select("key", "node", serial, _shingles(similarity).alias("shingles")),
        "suspect-sets",
    )
    firsts = {"key": "min(key)", "serial": "min(serial)", "size": "min(size(shingles))"}
    nodes = sets.groupBy("node").agg(*to_aliased_columns(firsts))
    nodes = nodes.join(
        holders.selectExpr("key", "true AS holds"), "key", "left"
    ).fillna(False, "holds")
    nodes = materialize_lookup_table(
        nodes.orderBy("key").withColumn("rank", F.monotonically_increasing_id()),
        "suspect-ranks",
    )

    seen = _count_seen_shingles(
        sets.join(nodes, "serial").select("rank", "holds", "size", "shingles"),
        nodes,
        similarity,
    )
    old = (
        seen.join(nodes, "rank")
        .where(f"100 * seen >= {similarity.percent:d}L * size")
        .select("node")
        .distinct()
    )
    copies = holders.join(
        holders.groupBy("key.fingerprint").agg(F.min("key").alias("key")),
        "key",
        "left_anti",
    )
    return (
        sets.join(materialize_lookup_table(old, "old-texts"), "node")
        .select("key")
        .union(copies)
        .distinct()
    )


def _count_seen_shingles(
    sets: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Per ``rank`` and band: how many of the text's shingles were ``seen`` in the earlier texts that count for it."""
    # Texts meet within bands of sizes that double. One near the top of its band also joins the next.
    band = F.expr(
        f"explode(sequence(int(log2(size)), int(log2(size * 100L / {similarity.percent:d}))))"
    )
    postings = sets.withColumn("band", band).withColumn(
        "shingle", F.explode("shingles")
    )
    ranks = {
        "rank": "min(rank)",
        "holder": "min(IF(holds, rank, NULL))",
        "last_other": "max(IF(holds, NULL, rank))",
    }
    firsts = postings.groupBy("band", "shingle").agg(*to_aliased_columns(ranks))
    # For holders it is enough to count what each has first. Only a shingle that passes on to another text is listed.
    listed = {
        name: f"IF(holder < last_other, {name}, NULL)" for name in ("shingle", "holder")
    }
    firsts = materialize(
        firsts.groupBy("rank", "band", *to_aliased_columns(listed)).count(),
        "first-shingles",
    )

    own = firsts.groupBy("rank", "band").agg(F.sum("count").alias("own"))
    of_holders = (
        nodes.where("holds")
        .withColumn("band", band)
        .join(own, ["rank", "band"], "left")
    )
    passed_on = postings.where("NOT holds").join(
        firsts.select("band", *listed), ["band", "shingle"]
    )
    of_others = passed_on.where("holder < rank").groupBy("rank", "band").count()
    return of_holders.selectExpr(
        "rank", "band", "size - coalesce(own, 0) AS seen"
    ).union(of_others)


def _suspects(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """The fingerprint, as ``node``, of each text that passes ``Similarity.screen`` against the different texts."""

    def margin(shingles: Column) -> Column:
        return F.least(
            shingles, 1 + F.floor(shingles * (100 - similarity.percent) / 300)
        )

    def screen(shingles: Column) -> Column:
        size = F.size(shingles).cast("long")
        least = F.ceil(size * similarity.percent / 100)
        length = F.least(size, size - least + margin(size))
        front = F.slice(F.sort_array(shingles), 1, length.cast("int"))
        # Its fingerprint is a shingle that a text shares with no other, so that every text gets a count.
        marked = F.array_append(front, F.col("key.fingerprint"))
        return F.array(
            F.struct(marked.alias("front"), (length - margin(least) + 1).alias("spare"))
        )

    worded = texts.where(F.col("text").rlike(r"\S"))
    fronts = worded.select(
        F.col("key.fingerprint").alias("node"),
        F.inline(let(_shingles(similarity), screen)),
    )
    owners = fronts.withColumn("shingle", F.explode("front")).groupBy("shingle")
    private = owners.agg(
        *to_aliased_columns(
            {"node": "min(node)", "last": "max(node)", "spare": "min(spare)"}
        )
    )
    return (
        private.where("node = last")
        .groupBy("node", "spare")
        .count()
        .where("count <= spare")
        .select("node")
    )


def _shingles(similarity: SimilarityConfig) -> Column:
    """The hashes of the distinct shingles of a ``text`` that has a word."""
    width = similarity.shingle_words

    def of_words(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, width))
        )

    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.transform(
        F.regexp_extract_all(lowered, F.lit(r"\S++"), 0), lambda word: F.xxhash64(word)
    )
    return F.array_distinct(let(words, of_words))
