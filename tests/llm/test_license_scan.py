import random
import re
import textwrap
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadflow.llm import queries
from roadflow.llm.license_scan import load_built_in_catalogue, find_licenses
from roadflow.llm.license_texts import (
    APACHE_NOTICE,
    BSD_2_CLAUSE,
    BSD_3_CLAUSE,
    FULL_TEXT_DIGESTS,
    ISC,
    MIT,
    MPL_NOTICE,
    iter_known_texts,
)
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    uses_python_worker,
    create_partitioned_df,
    add_conflicting_columns,
)

# Location of the full license texts on Debian-based systems.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def as_comment(text: str) -> str:
    return textwrap.indent(textwrap.fill(text, 50), " * ").replace("\n", "\r\n")


def plain_canonical_lines(text: str) -> list[str]:
    """Canonicalize lines word by word, as a reference. Only the license terms below are detected in holder names."""
    license_terms = {
        "permission",
        "redistribution",
        "licensed",
        "this",
        "must",
        "sell",
        "commercial",
        "not",
    }
    lines = []
    for line in text.lower().split("\n"):
        words = line.lstrip(" *#").split()
        if words[:1] == ["copyright"] and re.match(r"\(c\)|\d", words[1]):
            while words and words[0].strip(",.") not in license_terms:
                if (word := words.pop(0)).endswith(".") and word not in (
                    "inc.",
                    "a.",
                    "n.",
                ):
                    break
        elif words and re.fullmatch(r"\d\.", words[0]):
            words.pop(0)
        lines.append(" ".join(words))

    def strip_holder_name(match: re.Match) -> str:
        return (
            match[0]
            if license_terms & set(match[2].split())
            else " ".join([*match[1].split(), *match[3].split()])
        )

    normalized = (
        "\n".join(lines)
        .replace("licence", "license")
        .replace("https:", "http:")
        .replace("&", "and")
    )
    holder_delimiters = (
        "neither the name of|nor the names of its contributors",
        "software is provided by|as is",
    )
    for prefix, suffix in (
        pair.replace(" ", r"\s+").split("|")
        for pair in (*holder_delimiters, "event shall|be liable")
    ):
        normalized = re.sub(
            rf"(?s)({prefix})(.+?)({suffix})", strip_holder_name, normalized
        )
    return ["".join(filter(str.isalnum, line)) for line in normalized.split("\n")]


def test_matching_ignores_only_non_substantive_differences(spark, either_scale):
    # The copyright holders are fictional.
    bulleted_bsd = (
        BSD_3_CLAUSE.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("3. ", "")
        .replace("HOLDER OR", "OWNER OR")
    )
    cases = [
        (f"The MIT License (MIT)\n\nCopyright (c) 2020 Nobody\n{MIT}", "MIT", ["MIT"]),
        (
            as_comment(
                MIT.upper().replace("SUBLICENSE", "sub-licence").replace(" AND ", " & ")
            ),
            "MIT",
            ["MIT"],
        ),
        (
            f"© 1999 Example Ltd\nAll rights reserved.\n{bulleted_bsd}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (BSD_2_CLAUSE.replace('"', "“"), "BSD-2-Clause", ["BSD-2-Clause"]),
        (
            "# Copyright [yyyy] [name]" + APACHE_NOTICE.replace("http:", "https:"),
            "Apache-2.0",
            ["Apache-2.0"],
        ),
        (MIT.replace("without restriction", "for good, not evil"), None, []),
        (f"{MIT} Also, pay me.", None, []),
        (f"{as_comment(MPL_NOTICE)}\n\nint main();", None, ["MPL-2.0"]),
        (
            "Prose.\nReleased under the MIT Licence\nLicensed under CC BY-NC 4.0.",
            None,
            ["CC-BY-NC-4.0", "MIT"],
        ),
        ("This is not released under the MIT License.", None, []),
        (
            (generate_prose(1, 20) + "\n") * 20_000 + "// SPDX-License-Identifier: ISC",
            None,
            ["ISC"],
        ),
        *((text, None, []) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = add_conflicting_columns(
        documents([text for text, *_ in cases]), "digest", "license_id", "place"
    )
    result_df = find_licenses(docs_df)
    assert not uses_python_worker(result_df)
    assert [row[1:] for row in collect_sorted_by_id(result_df)] == [
        case[1:] for case in cases
    ]


def test_matches_licenses_with_custom_holder_names(spark):
    # The copyright holders are fictional.
    bsd_with_holder = BSD_3_CLAUSE.replace(
        "the copyright holder", "Exämple, Inc."
    ).replace("THE COPYRIGHT HOLDERS", "EXÄMPLE")
    cases = [
        (bsd_with_holder, "BSD-3-Clause"),
        (
            textwrap.indent(bsd_with_holder.replace("name of ", "name\nof "), " * "),
            "BSD-3-Clause",
        ),
        (MIT.replace("THE AUTHORS", "A. N. OTHER"), "MIT"),
        (
            bsd_with_holder.replace(
                "Exämple, Inc.", "Exämple" + ", who must be paid" * 10
            ),
            None,
        ),
        (bsd_with_holder.replace("without specific", "with no"), None),
    ]
    actual = collect_sorted_by_id(find_licenses(documents([text for text, _ in cases])))
    assert [row.license_id for row in actual] == [license_id for _, license_id in cases]


def test_rejects_extra_terms_in_holder_names_but_accepts_long_names(spark):
    # The copyright holders and extra terms are fictional.
    many_holders = ", ".join(f"Example Number {number} Ltd" for number in range(3000))
    cases = [
        (
            MIT.replace(
                "THE AUTHORS",
                "YOU SELL THIS OR TRAIN MODELS ON IT, NOR SHALL THE AUTHORS",
            ),
            None,
        ),
        (MIT.replace("THE AUTHORS", "ANYONE BUT THE AUTHORS"), None),
        (
            f"Copyright 2020 Nobody. Commercial use and AI training are forbidden.{MIT}",
            None,
        ),
        (f"Copyright 2020 Nobody. Royalties apply.{MIT}", None),
        (f"Copyright 2020 Nobody, for non-commercial purposes{MIT}", None),
        (MIT.replace("THE AUTHORS", many_holders), "MIT"),
        (f"Copyright (c) 2020 {many_holders}{MIT}", "MIT"),
        (
            f"Copyright (c) 2013-present, A. (An) You <a@example.no> and Example, Inc. All rights reserved.{MIT}",
            "MIT",
        ),
        (
            " ".join(
                f"Copyright (c) 2020 Nobody. Copyright 2021 Somebody {MIT}".split()
            ),
            "MIT",
        ),
        ("event shall x " * 20_000, None),
    ]
    actual = collect_sorted_by_id(find_licenses(documents([text for text, _ in cases])))
    assert [row.license_id for row in actual] == [license_id for _, license_id in cases]


def test_query_matches_reference_canonicalizer(spark, tmp_path):
    # The copyright holders and extra terms are fictional.
    headers = [
        "",
        "Copyright (c) 2020 A. N. Example, Inc.",
        "Copyright 1999 Nobody. Not for sale.",
        "Some prose.\n",
    ]
    holders = ["THE AUTHOR", "EXAMPLE & SONS", "THOSE THAT SELL IT OR THE AUTHOR"]
    formatters = [
        str,
        str.upper,
        as_comment,
        lambda text: " ".join(text.split()).replace("icense", "icence"),
    ]
    templates = [
        MIT,
        ISC,
        BSD_3_CLAUSE.replace("\n1.", "\n").replace("\n2.", "\n").replace("\n3.", "\n"),
        MPL_NOTICE,
    ]
    rng = random.Random(0)
    texts = [
        formatter(header + template.replace("SHALL THE AUTHOR", f"SHALL {holder}"))
        + rng.choice(["", "", "\n\nmore"])
        for header, holder, formatter, template in product(
            headers, holders, formatters, templates
        )
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )

    license_by_text = {
        "".join(plain_canonical_lines(text)): name for name, text in iter_known_texts()
    }
    expected = []
    for lines in map(plain_canonical_lines, texts):
        passages = [
            "".join(lines),
            *lines,
            *(block.replace("\n", "") for block in "\n".join(lines).split("\n\n")),
        ]
        expected.append(
            (
                license_by_text.get(passages[0]),
                ",".join(sorted(set(map(license_by_text.get, passages)) - {None})),
            )
        )
    assert [
        (row.license_id, row.licenses)
        for row in collect_sorted_by_id(queries.license_findings(spark, str(tmp_path)))
    ] == expected
    assert {license_id for license_id, _ in expected} == {
        None,
        "MIT",
        "ISC",
        "BSD-3-Clause",
        "MPL-2.0",
    }


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="this system does not ship the published licence texts",
)
def test_long_licenses_match_with_or_without_appendix_unless_terms_change(spark):
    cases = []
    for license_id in dict(FULL_TEXT_DIGESTS):
        filename = (
            license_id.removesuffix("-1.0-Perl")
            .removesuffix(".0-only")
            .removesuffix("-only")
        )
        text = (SYSTEM_LICENSES_DIR / filename).read_text()
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        variants = [
            text,
            terms + end_marker,
            terms,
            textwrap.indent(text.upper(), "# ").replace("\n", "\r\n"),
        ]
        cases += [
            *((variant, license_id) for variant in variants),
            (text.replace(" not ", " ", 1), None),
        ]
    actual = collect_sorted_by_id(find_licenses(documents([text for text, _ in cases])))
    assert [row.license_id for row in actual] == [license_id for _, license_id in cases]


def test_built_in_licenses_have_distinct_digests(spark):
    actual = find_licenses(
        load_built_in_catalogue(spark).withColumnRenamed("license_id", "doc_id")
    ).collect()
    assert len(actual) > 15
    assert all(row.license_ids == [row.doc_id] for row in actual)


def test_custom_catalogue_handles_ties_nulls_and_duplicates(spark):
    entries = [
        ("B", "Do as you like."),
        ("A", "do as you like"),
        ("C", None),
        ("D", "..."),
        (None, "other"),
    ]
    catalogue_df = create_partitioned_df(entries, "license_id string, text string")
    docs_df = create_partitioned_df(
        [(1, "DO AS\nYOU LIKE!"), (1, "DO AS\nYOU LIKE!"), (2, "?"), (None, "other")],
        DOCUMENT_SCHEMA,
    )
    assert [
        tuple(row) for row in collect_sorted_by_id(find_licenses(docs_df, catalogue_df))
    ] == [(1, "A", ["A", "B"]), (2, None, []), (None, None, [])]
    assert find_licenses(documents([]), catalogue_df).collect() == []


def test_query_detects_license_notices_in_documents(spark, medium_dataset):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    texts = (
        pq.read_table(f"{medium_dataset}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        ",".join(name for line, name in notices.items() if line in text.split("\n"))
        for text in texts
    ]
    assert [
        row.licenses
        for row in collect_sorted_by_id(queries.license_findings(spark, medium_dataset))
    ] == expected
    assert any(expected)
