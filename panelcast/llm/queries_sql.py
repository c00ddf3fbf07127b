"""DuckDB equivalents of the corpus queries expressible in SQL. Some compare all pairs, so use small tables only."""

TRIGRAM_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n FROM words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text) AS shingle
    FROM numbered WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

EMBEDDING_DUPLICATE_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.93
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT vec_id, other FROM reach JOIN links ON reached = one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(reached) AS component_id,
    min(reached) = vec_id AS kept
FROM reach GROUP BY vec_id
"""

CLEANING_FILTER_AUDIT = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS w
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        if(len(w) < 200, 'A', ''),
        if(100 * len(list_distinct(w)) < 50 * len(w), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), orders AS (
    SELECT '' AS filter_order
    UNION ALL SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), fates AS (
    SELECT *, filter_order[step] AS letter,
        coalesce(list_min(list_filter([1, 2, 3, 4, 5], lambda s: contains(fails, filter_order[s]))), 6) AS gone_at
    FROM judged, orders, unnest([1, 2, 3, 4, 5]) AS steps(step) WHERE length(filter_order) = 5
)
SELECT part, filter_order, step,
    count(*) FILTER (gone_at > step) AS kept,
    count(*) FILTER (gone_at = step) AS removed,
    count(*) FILTER (gone_at < step AND contains(fails, letter)) AS redundant,
    count(*) FILTER (fails = letter) AS unique_fails,
    count(*) FILTER (gone_at = step AND quality = 1) AS good_lost,
    count(*) FILTER (gone_at = step AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
    letter AS "filter"
FROM fates GROUP BY part, filter_order, step, letter
"""

# RE2 returns no offsets, so matches are delimited with a control character assumed absent from the text, then split.
# Each match produces two segments: the prefix before its value, and the value itself.
PLAIN_SECRETS = r"""
WITH patterns(kind, place, regex, marking, min_length) AS (VALUES
    ('assign', 1, '((?:[Pp][Aa][Ss]{2}[Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]'
        || '|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["'']? *[:=] *["'']?)([A-Za-z0-9+/_.=-]+)', '|\1|\2|', 12),
    ('access', 2, 'AKIA[A-Z0-9]+', '||\0|', 18),
    ('hex', 3, '[0-9a-f]{16,}', '||\0|', 16)
), marked AS (
    SELECT doc_id, kind, place, min_length,
        string_split(regexp_replace(text, regex, replace(marking, '|', chr(31)), 'g'), chr(31)) AS pieces
    FROM documents, patterns
), pieces AS (
    SELECT * EXCLUDE pieces, length(unnest(pieces)) AS size, generate_subscripts(pieces, 1) AS number FROM marked
), spans AS (
    SELECT doc_id, kind, place, sum(size) OVER in_text AS stop, size + lag(size) OVER in_text AS width
    FROM pieces WINDOW in_text AS (PARTITION BY doc_id, kind ORDER BY number)
    QUALIFY number % 3 = 0 AND size >= min_length
)
SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign, count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(kind || ':' || stop - width || ':' || stop, ',' ORDER BY stop - width, place), ''))
        AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id) GROUP BY doc_id
"""

CHAT_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role <> 'system', role, text)
            AS said,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, text) AS learned
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(learned) AS loss_chars, sha256(learned) AS loss_sha256
FROM joined
"""
