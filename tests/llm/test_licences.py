"""Test licence matching and inheritance on synthetic file trees."""

import math
import re
from collections import Counter
from importlib.resources import files
from pathlib import PurePosixPath
from random import Random

import pytest

from spanlens.llm import corpus, licences
from spanlens.llm.licence_templates import TEMPLATES, LicenceTemplate
from tests.compare import assert_same_rows
from tests.llm.samples import make_documents_df, generate_prose

LICENCE_TEXTS = {template.licence: template.text for template in reversed(TEMPLATES)}


def prepend_licence_header(text: str) -> str:
    header = "".join(
        f"# {line}\n"
        for line in f"Copyright 2031 Nobody. All rights reserved.\n\n{text}".split("\n")
    )
    return f"{header}\n{generate_prose(len(text), 200)}"


def test_files_use_declared_licence_or_inherit_from_nearest_directory(spark):
    mpl_mentioning_lgpl = "Mozilla Public License\nVersion 2.0\n\nOr the GNU Lesser General Public License, version 2.1."
    cases = [
        (
            "LICENSE",
            f"Copyright 2031 Nobody\n\n{LICENCE_TEXTS['MIT']}",
            "MIT",
            "licence_file",
            "LICENSE",
        ),
        ("readme.txt", generate_prose(1, 400_000), "MIT", "inherited", "LICENSE"),
        *[("src/deep/down/a.py", None, "MIT", "inherited", "LICENSE")] * 2,
        ("src/license.py", "def license(): pass", "MIT", "inherited", "LICENSE"),
        (
            "src/b.py",
            "Released under the Frobnitz License.",
            "NOASSERTION",
            "header",
            "src/b.py",
        ),
        (
            "src/c.py",
            f"{generate_prose(2, 900)} Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "src/c.py",
        ),
        (
            "lib/COPYING.txt",
            LICENCE_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "licence_file",
            "lib/COPYING.txt",
        ),
        (
            "lib/LICENSE-ISC",
            "SPDX-License-Identifier: ISC",
            "ISC",
            "licence_file",
            "lib/LICENSE-ISC",
        ),
        (".\\lib\\\\sub\\d.c", "", "GPL-2.0 AND ISC", "inherited", "lib/COPYING.txt"),
        ("library/e.c", "", "MIT", "inherited", "LICENSE"),
        (
            "own/licence.md",
            "Ask us first.",
            "NOASSERTION",
            "licence_file",
            "own/licence.md",
        ),
        ("mix/LICENSE", mpl_mentioning_lgpl, "MPL-2.0", "licence_file", "mix/LICENSE"),
        ("own/f.c", "", "NOASSERTION", "inherited", "own/licence.md"),
        (None, "", None, "none", None),
        (None, "All rights reserved.", "LicenseRef-Proprietary", "header", None),
        *[
            (
                f"h/{name}.py",
                prepend_licence_header(text),
                name,
                "header",
                f"h/{name}.py",
            )
            for name, text in LICENCE_TEXTS.items()
        ],
    ]
    result_df = licences.scan(
        make_documents_df(
            spark, [(None, text, path) for path, text, *_ in cases], "path string"
        )
    )
    assert_same_rows(
        result_df.select("path", "licence", "origin", "declared_in"),
        [(row[0], *row[2:]) for row in cases],
    )


def test_declared_licence_overrides_directory_and_is_not_confused_with_similar_licences(
    spark,
):
    copyright_line = "// Copyright 2031 Nobody. All rights reserved.\n"
    spdx_tag = "/* SPDX-License-Identifier: {} */".format
    bsd_style_header = f"{copyright_line}// Use of this source code is governed by a BSD-style\n// license"
    gpl_library_notice = LICENCE_TEXTS["GPL-2.0"].replace("program", "library")
    expressions = [
        "BUSL-1.1",
        "EPL-2.0",
        "LGPL-2.0",
        "(GPL-2.0+ WITH Linux-syscall-note) OR BSD-3-Clause",
    ]
    cases = [
        ("mit/MIT-LICENSE", LICENCE_TEXTS["MIT"], "MIT", "licence_file"),
        (
            "mit/plain.c",
            "Copyright 2031 Nobody. The damage was distributed under the roof.",
            "MIT",
            "inherited",
        ),
        *[
            (
                "mit/tagged.c",
                copyright_line + spdx_tag(expression),
                expression,
                "header",
            )
            for expression in expressions
        ],
        (
            "mit/a.md",
            "This work is licensed under CC BY-NC-ND 4.0.",
            "CC-BY-NC-ND-4.0",
            "header",
        ),
        (
            "mit/b.md",
            "This work is licensed under CC BY-NC-ND 3.0.",
            "NOASSERTION",
            "header",
        ),
        (
            "mit/c.md",
            f"{copyright_line}Licensed under the Frobnitz Community License.",
            "NOASSERTION",
            "header",
        ),
        (
            "mit/d.md",
            f"{copyright_line}{generate_prose(1, 200)}\nReleased under the ISC License.",
            "ISC",
            "header",
        ),
        (
            "mit/e.c",
            gpl_library_notice.replace("General", "Library General"),
            "LGPL-2.0",
            "header",
        ),
        ("mit/f.c", gpl_library_notice, "GPL-2.0", "header"),
        ("mit/g.c", copyright_line, "LicenseRef-Proprietary", "header"),
        ("mit/check-license.sh", "exit 0", "MIT", "inherited"),
        (
            "bsd/LICENSE",
            copyright_line + LICENCE_TEXTS["BSD-3-Clause"],
            "BSD-3-Clause",
            "licence_file",
        ),
        (
            "bsd/a.go",
            f"{bsd_style_header} that can be found in the LICENSE file.",
            "BSD-3-Clause",
            "inherited",
        ),
        ("bsd/b.go", bsd_style_header, "BSD-3-Clause", "inherited"),
        ("alone/a.go", bsd_style_header, "NOASSERTION", "header"),
        (
            "apache/LICENSE.APACHE2",
            LICENCE_TEXTS["Apache-2.0"],
            "Apache-2.0",
            "licence_file",
        ),
        (
            "apache/a.rs",
            f"{copyright_line}// See LICENSE for details.",
            "Apache-2.0",
            "inherited",
        ),
    ]
    rows = [(doc_id, text, path) for doc_id, (path, text, *_) in enumerate(cases)]
    result_df = licences.scan(make_documents_df(spark, rows, "path string"))
    assert_same_rows(
        result_df.select("doc_id", "licence", "origin"),
        [(n, *row[2:]) for n, row in enumerate(cases)],
    )


def test_combines_all_licences_and_restrictive_clauses_in_a_file(spark):
    mit = LICENCE_TEXTS["MIT"]
    gpl = LICENCE_TEXTS["GPL-3.0"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    copyright_line = "\nCopyright (c) 2031 Nobody\n"
    spdx_tag = "// SPDX-License-Identifier: {}\n".format
    restricted_mit = "LicenseRef-Restricted AND MIT"
    cases = [
        ("a.c", f"{mit}\n{generate_prose(1, 300)}\n{gpl}", "GPL-3.0 AND MIT"),
        ("b.c", f"{copyright_line}{mit}{copyright_line}{gpl}", "GPL-3.0 AND MIT"),
        (
            "c.c",
            f"Licensed under the MIT License.\n{generate_prose(2, 300)}\nReleased under the ISC License.",
            "ISC AND MIT",
        ),
        (
            "d.c",
            spdx_tag("MIT OR ISC")
            + spdx_tag("GPL-3.0-only")
            + spdx_tag("GPL-3.0-only"),
            "GPL-3.0-only AND (MIT OR ISC)",
        ),
        ("e.c", spdx_tag("GPL-3.0-or-later") + gpl, "GPL-3.0-or-later"),
        ("f.c", spdx_tag("MIT") + gpl, "GPL-3.0 AND MIT"),
        ("g.c", "This file is not licensed under the MIT License.", "NOASSERTION"),
        (
            "h.c",
            "Formerly licensed under the MIT License. Released under the ISC License.",
            "ISC",
        ),
        (
            "i.c",
            f"{mit}\nThis software may not be used for commercial purposes.",
            restricted_mit,
        ),
        (
            "j.md",
            "Licensed under CC BY-NC 4.0. For non-commercial use only.",
            "CC-BY-NC-4.0",
        ),
        ("k.md", "The commercial district lies by the river.", None),
        (
            "good/LICENSE",
            mit.replace(
                "\nTHE", "\nThe Software shall be used for Good, not Evil.\nTHE"
            ),
            restricted_mit,
        ),
        ("good/a.c", "", restricted_mit),
        (
            "clause/LICENSE",
            f'"Commons Clause" License Condition v1.0{copyright_line}{mit}',
            restricted_mit,
        ),
        (
            "bundle/LICENSE",
            f"{copyright_line}{bsd}\nBundled parts:{copyright_line}{mit}",
            "BSD-3-Clause AND MIT",
        ),
        (
            "joined/LICENSE",
            f"{mit}\nBundled:\n{gpl}\n{bsd}",
            "BSD-3-Clause AND GPL-3.0 AND MIT",
        ),
        (
            "joined/a.c",
            spdx_tag("(MIT OR ISC)") + spdx_tag("Zlib"),
            "(MIT OR ISC) AND Zlib",
        ),
        ("bundle/LICENSE-MIT", mit, "MIT"),
        ("bundle/COPYING", spdx_tag("ISC OR Zlib"), "ISC OR Zlib"),
        ("bundle/a.c", None, "BSD-3-Clause AND (ISC OR Zlib) AND MIT"),
        ("bundle/b.c", "For non-commercial use only.", "LicenseRef-Restricted"),
        (
            "own/LICENSE",
            "All rights reserved.\nRedistribution and use are permitted on Sundays.",
            "NOASSERTION",
        ),
    ]
    result_df = licences.scan(
        make_documents_df(
            spark, [(None, text, path) for path, text, _ in cases], "path string"
        )
    )
    assert dict(result_df.select("path", "licence").collect()) == {
        path: licence for path, _, licence in cases
    }


def test_copyright_holder_names_do_not_reduce_similarity(spark):
    rng = Random(3)
    holders = [
        ", ".join("".join(rng.choices("qxzjkv", k=9)) for _ in range(12))
        for _ in range(60)
    ]
    rows = [
        (n, f"Copyright (c) 2031 {names}\n\n{LICENCE_TEXTS['MIT']}", f"{n}/LICENSE")
        for n, names in enumerate(holders)
    ]
    result_df = licences.scan(make_documents_df(spark, rows, "path string"))
    assert_same_rows(result_df.select("licence", "similarity"), [("MIT", 1.0)] * 60)


def test_random_tree_matches_brute_force_similarity_and_inheritance(spark):
    rng = Random(5)
    terms = "alpha beta gamma delta epsilon zeta eta theta".split()

    def generate_notice() -> str:
        return " ".join(["licence", *rng.choices(terms, k=5)])

    template_texts = [generate_notice() for _ in range(4)]
    # Two licences share each template text, so every match exercises tie-breaking.
    templates = [
        LicenceTemplate(f"{prefix}{i}", text)
        for i, text in enumerate(template_texts)
        for prefix in "BA"
    ]
    filenames = ["LICENSE", "COPYING", *["code.c"] * 10]
    paths = [
        PurePosixPath(*rng.choices("xyz", k=rng.randint(1, 4)), rng.choice(filenames))
        for _ in range(150)
    ]
    texts = [
        (
            generate_notice()
            if path.name != "code.c" or rng.random() < 0.3
            else rng.choice(terms)
        )
        for path in paths
    ]
    doc_freq = Counter(term for text in texts for term in set(text.split()))

    def compute_tf_idf(text: str) -> Counter:
        counts = Counter(text.split())
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(151 / (1 + doc_freq[term])))
            for term, n in counts.items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def get_declared_licence(path: PurePosixPath, text: str) -> str | None:
        similarities = {
            template.licence: sum(
                w * compute_tf_idf(text)[t]
                for t, w in compute_tf_idf(template.text).items()
            )
            for template in templates
        }
        best = max(sorted(similarities), key=similarities.get)
        return (
            best
            if "licence" in text and similarities[best] >= 0.75
            else None if path.name == "code.c" else "NOASSERTION"
        )

    declared = list(map(get_declared_licence, paths, texts))

    def get_inherited_licence(path: PurePosixPath) -> str | None:
        for directory in path.parents:
            if dir_licences := {
                licence
                for other, licence in zip(paths, declared)
                if other.parent == directory and other.name != "code.c"
            }:
                return " AND ".join(sorted(dir_licences))
        return None

    result_df = licences.scan(
        make_documents_df(
            spark, zip(range(150), texts, map(str, paths)), "path string"
        ),
        templates,
    )
    expected = [
        licence or get_inherited_licence(path) for licence, path in zip(declared, paths)
    ]
    assert len(set(expected)) > 5
    assert_same_rows(result_df.select("doc_id", "licence"), enumerate(expected))


def test_recognises_full_licence_texts_after_a_preamble(spark):
    texts = {
        file.stem: file.read_text("utf-8")
        for file in (files("spanlens.llm") / "licence_texts").iterdir()
    }
    # The preambles and the truncated, concatenated and retitled licences are synthetic test data.
    preambles = [
        "",
        "Copyright 2031 Nobody\n",
        f"Copyright 2031 Nobody. All rights reserved.\n{generate_prose(1, 60)}\n\n",
    ]
    untitled = [(name, text.strip().split("\n", 2)[2]) for name, text in texts.items()]
    agpl = f"GNU AFFERO GENERAL PUBLIC LICENSE\r\n  Version 3, 19 November 2007\r\n{dict(untitled)['GPL-3.0']}"
    bodies = [
        *texts.items(),
        *untitled,
        ("LGPL-3.0", texts["LGPL-3.0"] + texts["GPL-3.0"]),
        ("AGPL-3.0", agpl),
    ]
    cases = list(
        enumerate(
            (name, preamble + body) for name, body in bodies for preamble in preambles
        )
    )
    result_df = licences.scan(
        make_documents_df(
            spark, [(n, text, f"{n}/COPYING") for n, (_, text) in cases], "path string"
        )
    )
    assert dict(result_df.select("doc_id", "licence").collect()) == {
        n: name for n, (name, _) in cases
    }


def test_similarity_is_tf_idf_cosine_and_plan_has_no_python_udfs(
    spark, monkeypatch, capsys
):
    texts = ["Use this licence, this one, freely", "this and that", "this one", None]
    template = LicenceTemplate("Free", "use this licence freely and gladly")

    def compute_tf_idf(text: str) -> dict[str, float]:
        doc_freq = Counter(
            term
            for doc in texts
            for term in set(re.findall(r"\w+", (doc or "").lower()))
        )
        counts = Counter(re.findall(r"\w+", text.lower()))
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(5 / (1 + doc_freq[term])))
            for term, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    monkeypatch.setattr(
        licences, "settle", lambda df: df.explain() or corpus.settle(df)
    )
    result_df = licences.scan(
        make_documents_df(
            spark, [(*row, "a") for row in enumerate(texts)], "path string"
        ),
        [template],
        0.5,
    )
    result_df.explain()
    expected_similarity = sum(
        weight * compute_tf_idf(texts[0]).get(term, 0)
        for term, weight in compute_tf_idf(template.text).items()
    )
    assert result_df.where("licence = 'Free'").first().similarity == pytest.approx(
        expected_similarity, abs=1e-6
    )
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
