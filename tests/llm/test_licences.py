"""Tests for licence detection. All sample files and copyright holders are fictional."""

import math
import random
import textwrap
from importlib.resources import files as package_files

from lodgemart.llm.licence_templates import PROPRIETARY, TEMPLATES
from lodgemart.llm.licences import closest_templates, scan_licences
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

FILES_SCHEMA = "doc_id long, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."

BSD_3 = """Copyright 2008 Some Holder Inc.  All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:

    * Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
    * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the
distribution.
    * Neither the name of Some Holder Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
OWNER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_2 = (
    BSD_3[: BSD_3.index("    * Neither")] + BSD_3[BSD_3.index("\nTHIS SOFTWARE IS") :]
)


def declared(spark, texts):
    rows_by_id = collect_by_id(
        scan_licences(
            table(
                spark,
                [(doc_id, f"{doc_id}.py", text) for doc_id, text in enumerate(texts)],
                FILES_SCHEMA,
            )
        )
    )
    return [rows_by_id[doc_id].declared for doc_id in range(len(texts))]


def test_cosine_similarity_matches_tf_idf_formula(spark):
    rare_idf = math.log(3)
    common_idf = math.log(3 / 2)
    unseen_idf = math.log(2)
    passage_weights = {
        "red": (1 + math.log(2)) * rare_idf,
        "fox": common_idf,
        "red fox": rare_idf,
    }
    passage_weights |= dict.fromkeys(["runs", "red red", "fox runs"], unseen_idf)
    norm_product = math.hypot(*passage_weights.values()) * math.hypot(
        rare_idf, common_idf, rare_idf
    )
    dot_products = {
        "A": passage_weights["red"] * rare_idf + common_idf**2 + rare_idf**2,
        "B": common_idf**2,
    }
    passages_df = table(
        spark, [(1, "Red, red fox runs"), (2, "nothing")], "passage long, text string"
    )
    assert_rows(
        closest_templates(passages_df, {"A": ["red fox"], "B": ["blue fox"]}).drop(
            "passage"
        ),
        [
            (licence, round(dot_product / norm_product, 6))
            for licence, dot_product in dot_products.items()
        ],
    )


def test_detects_every_template_in_wrapped_comment(spark):
    templates = [
        (licence, text) for licence, texts in TEMPLATES.items() for text in texts
    ]
    comments = (textwrap.indent(textwrap.fill(text, 70), "# ") for _, text in templates)
    headers = [
        f"# Copyright 2020 Some Holder\n{comment}\n\nimport os\n"
        for comment in comments
    ]
    assert declared(spark, headers) == [licence for licence, _ in templates]


def test_detects_notices_at_any_position_and_ignores_unrelated_mentions(spark):
    cases = {
        f"{generate_text(random.Random(1), 200_000)}. {MIT}": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.\nSome text.": "CC-BY-NC-4.0",
        f"Copyright Some Holder. All rights reserved.\n{APACHE}": "Apache-2.0",
        "Some text.\nAll rights reserved.": PROPRIETARY,
        "She lost her driving license under the bridge.": None,
        "All human rights matter.": None,
        "Licensed under the Example Corporation Evaluation License.": None,
    }
    assert declared(spark, list(cases)) == list(cases.values())


def test_licence_files_match_on_full_text_and_propagate_to_subdirectories(spark):
    texts = {"BSD-3-Clause": BSD_3, "BSD-2-Clause": BSD_2}
    for file in (package_files("lodgemart.llm") / "licence_texts").iterdir():
        texts[file.name.removesuffix(".txt")] = textwrap.fill(
            file.read_text(encoding="utf-8"), 60
        )
    rows = [(None, f"{name}/LICENSE", text) for name, text in texts.items()]
    rows += [(None, f"{name}/src/x.py", "code") for name in texts]
    results = scan_licences(table(spark, rows, FILES_SCHEMA)).collect()
    assert "CC0-1.0" in texts and len(results) == len(rows)
    assert [row.licence for row in results] == [
        row.path.split("/")[0] for row in results
    ]
    assert all(row.similarity > 0.9 for row in results if row.declared)


def test_distinguishes_bsd_3_from_bsd_2_at_any_line_width(spark):
    def make_headers(text):
        wrapped = [text, *(textwrap.fill(text, width) for width in (20, 40, 72, 200))]
        return [
            f"{textwrap.indent(lines, '# ', bool)}\nimport os\n" for lines in wrapped
        ]

    licences = declared(spark, make_headers(BSD_3) + make_headers(BSD_2))
    assert licences == ["BSD-3-Clause"] * 5 + ["BSD-2-Clause"] * 5


def test_files_inherit_from_nearest_licence_file(spark, no_broadcast):
    cases = [
        ("a/LICENSE", MIT, "MIT", None),
        ("a/x.py", "code", "MIT", "a/LICENSE"),
        ("a/own.py", APACHE, "Apache-2.0", None),
        ("a/b/COPYING.txt", APACHE, "Apache-2.0", None),
        ("a/b/licence.md", APACHE, "Apache-2.0", None),
        ("a/b/c/LICENSE", "no known wording", "Apache-2.0", "a/b/COPYING.txt"),
        ("a/b/c/d/y.py", "", "Apache-2.0", "a/b/COPYING.txt"),
        ("a/bb/z.py", None, "MIT", "a/LICENSE"),
        ("a/bb/z.py", None, "MIT", "a/LICENSE"),
        ("ab/licenses.py", MIT, "MIT", None),
        ("ab/x.py", "code", None, None),
        (None, MIT, "MIT", None),
        (None, "code", None, None),
    ]
    files_df = table(
        spark, [(None, path, text) for path, text, *_ in cases], FILES_SCHEMA
    )
    result_df = scan_licences(
        with_conflicting_columns(files_df, "licence", "directory", "units")
    )
    expected = [(path, *expected_values) for path, _, *expected_values in cases]
    assert_rows(result_df.select("path", "licence", "inherited_from"), expected)


def test_root_licence_applies_to_all_paths_and_empty_input_returns_no_rows(spark):
    files_df = table(
        spark,
        [(1, "LICENSE", MIT), (2, "x", ""), (3, "a/b", ""), (4, None, "")],
        FILES_SCHEMA,
    )
    assert collect_by_id(scan_licences(files_df), "licence") == {
        1: "MIT",
        2: "MIT",
        3: "MIT",
        4: None,
    }
    assert scan_licences(files_df.limit(0)).count() == 0
