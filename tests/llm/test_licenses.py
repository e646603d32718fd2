"""Tests for license detection on small synthetic source trees."""

import textwrap
from importlib import resources

import pytest

from cartwake.llm.license_templates import TEMPLATES
from cartwake.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.llm.corpus import collect_by_id, add_conflicting_columns

SCHEMA = "doc_id long, repository string, path string, text string"
CODE = "def main():\n    return 0\n"


def scan_files(spark, files: list[tuple], **options) -> list[dict]:
    df = spark.createDataFrame([(i, *file) for i, file in enumerate(files)], SCHEMA)
    results = collect_by_id(scan_licenses(df, **options))
    return [results[doc_id] for doc_id in range(len(files))]


def as_comment(text: str) -> str:
    return "".join(f"# {line}\n" for line in text.splitlines())


def read_license_text(name: str) -> str:
    return (
        resources.files("cartwake.llm") / "license_texts" / f"{name}.txt"
    ).read_text("utf-8")


def test_detects_every_template_in_headers_and_license_files(spark):
    files, expected = [], []
    for name, templates in TEMPLATES.items():
        for text in (*templates, f"SPDX-License-Identifier: {name}"):
            copyright_notice = "Copyright 2031 Example Org\n" if len(text) > 200 else ""
            files.append((None, "main.py", as_comment(copyright_notice + text) + CODE))
            files.append((None, "LICENSE.txt", copyright_notice + text))
            expected += [name, name]
    assert [row["license"] for row in scan_files(spark, files)] == expected


def test_file_inherits_license_from_nearest_licensed_directory(spark, at_scale):
    long_license = (
        "\n  Apache License\n  Version 2.0, January 2004\n\n" + "Further terms. " * 900
    )
    cases = [
        (("a", "LICENSE", TEMPLATES["MIT"][-1]), ("MIT", "license_file", "LICENSE")),
        (("a", "main.py", CODE), ("MIT", "inherited", "LICENSE")),
        (("a", "src/deep/er/x.py", None), ("MIT", "inherited", "LICENSE")),
        (
            ("a", "lib/COPYING", long_license),
            ("Apache-2.0", "license_file", "lib/COPYING"),
        ),
        (("a", "./lib//sub/y.py", ""), ("Apache-2.0", "inherited", "lib/COPYING")),
        (("a", "library/license.py", CODE), ("MIT", "inherited", "LICENSE")),
        (
            ("a", "lib/z.py", CODE * 50_000 + "ISC Licence"),
            ("ISC", "header", "lib/z.py"),
        ),
        (
            ("a", "own/LICENSE", "Ask us first."),
            (UNKNOWN_LICENSE, "license_file", "own/LICENSE"),
        ),
        (("a", "own/w.py", CODE), (UNKNOWN_LICENSE, "inherited", "own/LICENSE")),
        (
            ("b", "main.py", "My fishing license ran out in the spring."),
            (None, None, None),
        ),
        ((None, "main.py", CODE), (None, None, None)),
        (("a", None, CODE), (None, None, None)),
    ]
    results = scan_files(spark, [file for file, _ in cases])
    assert [
        (row["license"], row["origin"], row["license_path"]) for row in results
    ] == [expected for _, expected in cases]


def test_scores_each_complete_notice_independently(spark):
    isc, bsd = (
        textwrap.fill(TEMPLATES[name][-1], 60) for name in ("ISC", "BSD-3-Clause")
    )
    # The copyright holder and filler text are synthetic.
    copyright_notice = "Copyright 2031 Example Org.\nAll rights reserved.\n\n"
    filler = "".join(
        f"Fishing license {i} ran out in the spring.\n" for i in range(300)
    )
    notices = [
        "Released under the MIT License.",
        "Licensed under CC BY-NC 4.0.",
        "ISC License",
    ]
    cases = [
        (f'"""\n{isc}\n"""\n{CODE}', "ISC"),
        (f"{CODE}/*\n{copyright_notice}{isc}\n*/\n{CODE}", "ISC"),
        (CODE + as_comment(copyright_notice + bsd) + CODE, "BSD-3-Clause"),
        (CODE + "\n" + bsd.replace(". ", ".\n\n"), "BSD-3-Clause"),
        (filler + "Released under the\nMIT License. Then we went home.", "MIT"),
        (filler + "\n".join(notices), "CC-BY-NC-4.0"),
        (filler + copyright_notice, "LicenseRef-All-Rights-Reserved"),
        (filler, None),
    ]
    results = scan_files(spark, [(None, "main.py", text) for text, _ in cases])
    assert [row["license"] for row in results] == [name for _, name in cases]


def test_detects_long_licenses_from_full_text(spark):
    names = "Apache-2.0 CC0-1.0 CC-BY-SA-4.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0".split()
    files, expected = [], []
    for name in [*names, "MPL-1.1", "MPL-2.0"]:
        # The copyright holder and trailing notice are synthetic.
        with_copyright = "Copyright 2031 Example Org\n\n" + read_license_text(name)
        without_title = (
            read_license_text(name)[200:]
            + "\n\nThe icons:\n\nReleased under the MIT License."
        )
        for text in (read_license_text(name), with_copyright, without_title):
            files += [
                (f"r{len(files)}", "COPYING", text),
                (f"r{len(files)}", "src/x.py", CODE),
            ]
            expected += [name, name]
    results = scan_files(spark, files)
    assert [row["license"] for row in results] == expected
    assert min(row["similarity"] for row in results) > 0.95


def test_distinguishes_license_variants_with_shared_text(spark):
    # The first two texts are synthetic, created by renaming a related license.
    affero = read_license_text("GPL-3.0").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    texts = {
        "AGPL-3.0": affero.replace("29 June", "19 November"),
        "CC-BY-NC-4.0": read_license_text("CC-BY-SA-4.0").replace(
            "ShareAlike", "NonCommercial"
        ),
        "LGPL-3.0": read_license_text("LGPL-3.0") + "\n" + read_license_text("GPL-3.0"),
    }
    files = [
        (None, "LICENSE", f"Copyright 2031 Example Org\n\n{text}")
        for text in texts.values()
    ]
    assert [row["license"] for row in scan_files(spark, files)] == list(texts)


def test_uses_cosine_similarity_and_breaks_ties_by_name(spark):
    templates = {"B": ["red green"], "A": ["red green"]}
    [row] = scan_files(spark, [("r", "LICENSE", "Red green blue")], templates=templates)
    assert row["license"] == "A"
    assert row["similarity"] == pytest.approx(3 / (3 * 5) ** 0.5, abs=1e-6)


def test_handles_dirty_and_empty_input(spark):
    files = [(1, "r", "LICENSE", "MIT License")] * 2 + [
        (2, "r", "x", None),
        (None, "r", "y", ""),
    ]
    df = add_conflicting_columns(spark.createDataFrame(files, SCHEMA))
    results = collect_by_id(scan_licenses(df))
    assert {doc_id: row["license"] for doc_id, row in results.items()} == {
        1: "MIT",
        2: "MIT",
    }
    assert scan_licenses(df.limit(0)).count() == 0
