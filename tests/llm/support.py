"""Synthetic text generators and brute-force reference implementations for testing the corpus operators."""

import random
import re
import string

from panelcast.runtime import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = "key id row node size block rank spans words source_rank found total directory".split()


def create_df(spark, rows, schema=DOCUMENT_SCHEMA):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_small_df(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def with_clashing_columns(df, *output_cols):
    """Add string columns that collide with internal columns and ``output_cols``, plus one whose name needs quoting."""
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in (*INTERNAL_COLUMN_NAMES, *output_cols, "a.b c")
        ),
    )


def assert_extra_columns_preserved(row, *overwritten_cols):
    assert {
        row[name]
        for name in (*INTERNAL_COLUMN_NAMES, "a.b c")
        if name not in overwritten_cols
    } == {"mine"}


def random_words(seed, count, letters=string.ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(count)]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def connected_components(num_nodes, edges):
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_non_null(ids):
    return min((value for value in ids if value is not None), default=None)


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def assert_native_plan(df, capsys):
    df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
