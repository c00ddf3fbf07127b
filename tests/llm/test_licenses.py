"""Tests for license matching and inheritance on a synthetic file tree."""

import math
import random
import textwrap
from collections import Counter
from pathlib import Path, PurePosixPath

import pytest

from panelcast.llm.license_templates import (
    GRANTS,
    ALL_RIGHTS_RESERVED,
    standard_templates,
)
from panelcast.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_native_plan,
    create_df,
    sorted_rows,
    random_words,
    random_text,
    with_clashing_columns,
)

FILE_SCHEMA = "path string, text string"
MIT = f"MIT License\n\nCopyright (c) 2031 Example Authors\n\n{GRANTS['MIT']}"
GPL_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
import os"""
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, "
    "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING "
    "IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

# Each row is the input path and text, followed by the expected license, license_origin and license_path.
FILE_TREE = [
    ("app/LICENSE", MIT, "MIT", "license_file", "app/LICENSE"),
    ("app/main.py", "print()", "MIT", "inherited", "app/LICENSE"),
    ("app/main.py", "print()", "MIT", "inherited", "app/LICENSE"),
    ("app/main.py", "// SPDX-License-Identifier: ISC", "ISC", "header", "app/main.py"),
    ("/app//a/b/c/null", None, "MIT", "inherited", "app/LICENSE"),
    ("app/license.py", "", "MIT", "inherited", "app/LICENSE"),
    ("app/gpl.py", GPL_HEADER, "GPL-2.0", "header", "app/gpl.py"),
    (
        "app/lib/COPYING.md",
        "Released under the Apache Licence v2",
        "Apache-2.0",
        "license_file",
        "app/lib/COPYING.md",
    ),
    (
        "app/lib/LICENSE",
        "See the other file.",
        "NOASSERTION",
        "license_file",
        "app/lib/LICENSE",
    ),
    ("app/lib/deep/x.c", "int x;", "Apache-2.0", "inherited", "app/lib/COPYING.md"),
    ("app/library/x.c", "int x;", "MIT", "inherited", "app/LICENSE"),
    (
        "app/vendor/licence.txt",
        "Ask us first.",
        "NOASSERTION",
        "license_file",
        "app/vendor/licence.txt",
    ),
    ("app/vendor/x.c", "int x;", "NOASSERTION", "inherited", "app/vendor/licence.txt"),
    (
        "both",
        "Copyright 2031 Example. All rights reserved. Licensed under the MIT License.",
        "MIT",
        "header",
        "both",
    ),
    (
        "late",
        f"{random_text(0, 50_000)}. Licensed under CC BY-SA 4.0.",
        "CC-BY-SA-4.0",
        "header",
        "late",
    ),
    ("closed", "Text.\nALL RIGHTS RESERVED", ALL_RIGHTS_RESERVED, "header", "closed"),
    ("story", "They lost their driving license under the sofa.", None, "none", None),
    (
        "app/a",
        "Licensed under the Frobnicate License.",
        "NOASSERTION",
        "header",
        "app/a",
    ),
    (
        "app/b",
        "This work is distributed under the terms of the Frobnicate License.",
        "NOASSERTION",
        "header",
        "app/b",
    ),
    (
        "app/c",
        "Released under the Mozilla Public License, version 1.1.",
        "NOASSERTION",
        "header",
        "app/c",
    ),
    (
        "app/d",
        "/* SPDX-License-Identifier: BUSL-1.1 */",
        "NOASSERTION",
        "header",
        "app/d",
    ),
    (
        "app/e",
        "<!-- SPDX-License-Identifier: MIT OR Apache-2.0-->",
        "MIT OR Apache-2.0",
        "header",
        "app/e",
    ),
    (
        "app/f",
        "# SPDX-License-Identifier: (MIT AND BUSL-1.1)",
        "NOASSERTION",
        "header",
        "app/f",
    ),
    (
        "app/g",
        "SPDX-License-Identifier: GPL-2.0+\nSPDX-License-Identifier: ISC",
        "GPL-2.0 AND ISC",
        "header",
        "app/g",
    ),
    (
        "bsd/LICENSE",
        f"{GRANTS['BSD-3-Clause']}\n\n{BSD_DISCLAIMER}",
        "BSD-3-Clause",
        "license_file",
        "bsd/LICENSE",
    ),
    (
        "own/LICENSE",
        f"{random_text(1, 300)}\n\n{GRANTS['MIT']}",
        "NOASSERTION",
        "license_file",
        "own/LICENSE",
    ),
    (None, "Released under the MIT License.", "MIT", "header", None),
    (None, None, None, "none", None),
]


def test_headers_take_precedence_and_nearest_license_file_is_inherited(spark, capsys):
    scanned_df = scan_licenses(
        with_clashing_columns(
            create_df(spark, (row[:2] for row in FILE_TREE), FILE_SCHEMA),
            "license",
            "cosine",
        )
    )
    results = scanned_df.collect()
    actual = (
        (row.path, row.text, row.license, row.license_origin, row.license_path)
        for row in results
    )
    assert sorted_rows(actual) == sorted_rows(FILE_TREE)
    assert_extra_columns_preserved(results[0])
    assert_native_plan(scanned_df, capsys)


def test_line_wrapped_headers_are_matched_in_full(spark):
    def wrap_notice(notice, width, prefix=""):
        lines = "\n\n".join(
            textwrap.fill(paragraph, width) for paragraph in notice.split("\n\n")
        ).split("\n")
        return "\n".join(prefix + line for line in lines)

    notices = [
        *GRANTS.items(),
        ("GPL-3.0", GRANTS["GPL-3.0"].replace(" of the License", "")),
    ]
    for name in ("BSD-2-Clause", "BSD-3-Clause"):
        clauses = GRANTS[name].replace(" Redistributions", "\n\n* Redistributions")
        notices.append(
            (
                name,
                clauses.replace(" Neither", "\n\n* Neither") + f"\n\n{BSD_DISCLAIMER}",
            )
        )
    copyright_line = "Copyright (c) 2031 Example Authors"
    code = random_text(0, 300)
    rows = []
    for name, notice in notices:
        for width in (40, 60, 72):
            layouts = {
                "plain": f"{copyright_line}\n\n{wrap_notice(notice, width)}\n\n{code}",
                "hashes": f"# {copyright_line}\n#\n{wrap_notice(notice, width, '# ')}\n{code}".replace(
                    "\n", "\r\n"
                ),
                "stars": f"{code}\n/*\n{wrap_notice(notice, width, ' * ')}\n */\n{code}",
                "markup": f"{code}\n<!-- {wrap_notice(notice, width)} -->\n{code}",
                "prose": f"{code}.\n{wrap_notice(notice, width)}\nRead on. Then {code}.",
            }
            rows += [
                (f"{name}/{len(notice)}/{width}/{layout}", text, name)
                for layout, text in layouts.items()
            ]
    gpl3_header = GPL_HEADER.replace(
        "2 of the License, or\n# (at your option)", "3, or (at your option)\n#"
    )
    actual = scan_licenses(
        create_df(
            spark,
            [*rows, ("gnu", gpl3_header, "GPL-3.0")],
            f"{FILE_SCHEMA}, wanted string",
        )
    ).collect()
    assert [
        (row.path, row.license, row.cosine)
        for row in actual
        if row.license != row.wanted
    ] == []


def test_each_template_matches_its_own_license(spark):
    rows = [
        (f"{i}/LICENSE", template["text"], template["license"])
        for i, template in enumerate(standard_templates())
    ]
    actual = scan_licenses(
        create_df(spark, rows, f"{FILE_SCHEMA}, wanted string")
    ).collect()
    assert [row for row in actual if (row.license, row.cosine) != (row.wanted, 1)] == []


def test_cosine_similarity_matches_reference_with_custom_templates(spark):
    templates = [
        ("A", "share alike share freely"),
        ("B", "share never"),
        (None, "x"),
        ("C", None),
    ]
    doc_freq = {"share": 2, "alike": 1, "freely": 1, "never": 1}

    def compute_tfidf(text):
        counts = Counter(text.split())
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq.get(t, 0))))
            for t, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    files_df = create_df(
        spark, [("LICENSE", "share freely freely today"), ("a/b", "")], FILE_SCHEMA
    )
    actual = scan_licenses(
        files_df,
        create_df(spark, templates, "license string, text string"),
        min_cosine=0.1,
    ).collect()
    cosine = sum(
        w * compute_tfidf(templates[0][1]).get(term, 0)
        for term, w in compute_tfidf("share freely freely today").items()
    )
    assert [(row.license, row.cosine) for row in actual] == [
        ("A", pytest.approx(cosine))
    ] * 2


def test_full_texts_resolve_to_correct_license_or_noassertion(spark):
    license_dir = Path("/usr/share/common-licenses")
    expected = {
        "Apache-2.0": "Apache-2.0",
        "BSD": "BSD-3-Clause",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
    }
    expected |= {"LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0"}
    expected |= dict.fromkeys(
        ["Artistic", "GFDL-1.2", "GFDL-1.3", "GPL-1", "LGPL-2", "MPL-1.1"],
        "NOASSERTION",
    )
    if not all((license_dir / name).exists() for name in expected):
        pytest.skip("this system does not ship the licence texts")
    texts = [(name, (license_dir / name).read_text()) for name in expected]
    files_df = create_df(spark, texts, "name string, text string").selectExpr(
        "*", "name || '/COPYING' AS path"
    )
    assert {
        row.name: row.license for row in scan_licenses(files_df).collect()
    } == expected
    full_text_matches = scan_licenses(
        files_df, create_df(spark, texts, "license string, text string")
    ).collect()
    assert all(row.license == row.name for row in full_text_matches)


def test_random_tree_matches_reference_scan_with_custom_cue(spark):
    rng = random.Random(0)
    vocabulary = [*random_words(0, 14), "1", "2"]
    templates = {f"L{i}": ["deed", *rng.sample(vocabulary, 6)] for i in range(6)}
    doc_freq = Counter(word for words in templates.values() for word in words)

    def compute_tfidf(words):
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(7 / (1 + doc_freq[t])))
            for t, n in Counter(words).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def match_license(words):
        cosines = {}
        for name, template in templates.items():
            min_doc_freq = min(doc_freq[word] for word in template if word.isalpha())
            rarest_terms = {
                word
                for word in template
                if word.isalpha() and doc_freq[word] == min_doc_freq
            }
            if rarest_terms & set(words) and set(filter(str.isdigit, template)) <= set(
                words
            ):
                cosines[name] = round(
                    sum(
                        weight * compute_tfidf(words)[term]
                        for term, weight in compute_tfidf(template).items()
                    ),
                    9,
                )
        return max(
            (name for name in cosines if cosines[name] >= 0.65),
            key=cosines.get,
            default=None,
        )

    def random_notice():
        return [
            "deed",
            *rng.sample(rng.choice(list(templates.values()))[1:], 5),
            *rng.choices(vocabulary, k=2),
        ]

    files = {}
    for i in range(150):
        directories = (
            ["unlicensed"] if i % 16 == 1 else rng.choices("abc", k=rng.randint(1, 4))
        )
        path = PurePosixPath(*directories, "LICENSE" if i % 8 == 0 else f"file{i}")
        files[path] = random_notice() if i % 4 == 0 else rng.choices(vocabulary, k=9)
    declared_licenses = {
        path: match_license(words) if "deed" in words else None
        for path, words in files.items()
    }
    declared_licenses |= {
        path: declared_licenses[path] or "NOASSERTION"
        for path in files
        if path.name == "LICENSE"
    }
    lookup_paths = {
        path: [path, *(parent / "LICENSE" for parent in path.parents)] for path in files
    }
    expected = {
        str(path): next(
            filter(None, map(declared_licenses.get, lookup_paths[path])), None
        )
        for path in files
    }
    files_df = create_df(
        spark,
        [(str(path), " ".join(words)) for path, words in files.items()],
        FILE_SCHEMA,
    )
    templates_df = create_df(
        spark,
        [(name, " ".join(words)) for name, words in templates.items()],
        "license string, text string",
    )
    assert {
        row.path: row.license
        for row in scan_licenses(files_df, templates_df, cue="deed").collect()
    } == expected
    assert {None, "NOASSERTION"} < set(expected.values()) and len(
        set(expected.values())
    ) > 5


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, [], FILE_SCHEMA)).collect() == []
