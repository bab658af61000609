"""Test license detection on real-world notice wording, with fictional copyright holders and synthetic prose."""

import random
from collections import Counter
from dataclasses import replace
from re import _parser

from onefold.llm import queries
from onefold.llm.license_catalog import COMMON_LICENSES, GAP, PROSE, LicenseCatalog
from onefold.llm.licenses import scan_licenses
from tests.llm.corpora import (
    NON_ALPHABETIC_TEXTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support.comparison import to_multiset
from tests.support.spark import get_query_plan

COPYRIGHT_HEADER = "Copyright (c) 2020 Example Works.\nAll rights reserved.\n\n"
BSD_GRANT = "Redistribution and use in source and binary\nforms are permitted provided that these conditions are met:\n"
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must\n   reproduce the above copyright notice.\n"
)
BSD_NON_ENDORSEMENT_CLAUSE = "3. No name may be used to endorse or promote products derived from this software without prior permission.\n"
MIT = "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy of this software.\n#\n"
MIT_CONDITION = "# The above copyright notice and this permission notice shall be included in all copies.\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'

# An abridged GNU license: its title, the sentences that mention other licenses, and its two possible endings.
GNU_HEADER = (
    "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nCopyright (C) 1991 Example Foundation, Inc.\n"
    "Everyone is permitted to copy and distribute verbatim copies\nof this license document.\n\n"
)
GNU_TERMS = (
    "Some other software is covered by the GNU Lesser General Public License instead. You can apply it too.\n"
    "IN NO EVENT WILL ANY COPYRIGHT HOLDER BE LIABLE TO YOU FOR DAMAGES.\n\n"
)
GNU_APPENDIX = (
    "Use it under the GNU General Public License, version 2 or any later version.\n\n"
    "For a library, use the GNU Lesser General Public License instead of this License.\n\n"
)

ONE_LINE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0",
        "copyleft",
    ),
    "Licensed under the Apache License, Version 2.0.": ("Apache-2.0", "permissive"),
    "Released under the MIT License.": ("MIT", "permissive"),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "non_commercial"),
    "All rights reserved.": ("All-Rights-Reserved", "proprietary"),
}


def scan_texts(spark, texts, **options) -> list[tuple]:
    docs_df = create_documents_df(spark, [(None, text) for text in texts]).selectExpr(
        "*", "0 AS licenses"
    )
    return [
        (*row.licenses, row.license_terms)
        for row in scan_licenses(docs_df, **options).drop("text").collect()
    ]


def test_sentence_sequence_determines_license(spark):
    cases = {
        COPYRIGHT_HEADER
        + BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_NON_ENDORSEMENT_CLAUSE
        + WARRANTY_DISCLAIMER: ("BSD-3-Clause", "permissive"),
        COPYRIGHT_HEADER
        + BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + WARRANTY_DISCLAIMER: ("BSD-2-Clause", "permissive"),
        BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: ("unclear",),
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + "Lunch is at noon. "
        + BSD_BINARY_CLAUSE: ("unclear",),
        MIT + MIT_CONDITION + WARRANTY_DISCLAIMER: ("MIT", "permissive"),
        MIT + WARRANTY_DISCLAIMER: ("MIT-0", "permissive"),
        COPYRIGHT_HEADER: ("All-Rights-Reserved", "proprietary"),
    }
    assert dict(zip(cases, scan_texts(spark, cases))) == cases


def test_ignores_licenses_mentioned_within_another_license(spark):
    full_gpl_text = GNU_HEADER + GNU_TERMS + GNU_APPENDIX
    proprietary_notice = "Pictures: all rights reserved.\n\n"
    secondary_clause = (
        '"Secondary License" means the GNU Affero General Public License, Version 3.0.'
    )
    portions_notice = (
        "Portions created by Example Works are Copyright (C) 2004. All Rights Reserved."
    )
    cases = {
        full_gpl_text: ("GPL-2.0", "copyleft"),
        GNU_HEADER + GNU_TERMS: ("GPL-2.0", "copyleft"),
        GNU_HEADER
        + GNU_TERMS
        + MIT
        + MIT_CONDITION
        + full_gpl_text: ("GPL-2.0", "MIT", "copyleft"),
        GNU_HEADER
        + proprietary_notice
        + full_gpl_text: ("GPL-2.0", "All-Rights-Reserved", "proprietary"),
        f"Mozilla Public License Version 2.0\n\n{secondary_clause}": (
            "MPL-2.0",
            "copyleft",
        ),
        f"Subject to the Mozilla Public License Version 1.1. The code is Frob. {portions_notice}": (
            "MPL-1.1",
            "copyleft",
        ),
        f"{COPYRIGHT_HEADER}Developed by: Example Works\n\n{MIT}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}{BSD_NON_ENDORSEMENT_CLAUSE}": (
            "NCSA",
            "permissive",
        ),
    }
    assert dict(zip(cases, scan_texts(spark, cases))) == cases


def test_company_suffix_is_not_a_sentence_boundary(spark):
    clause = BSD_NON_ENDORSEMENT_CLAUSE.replace(
        "No name",
        "Neither the name of Example Inc. nor that of Sample Ltd.\n * or others",
    )
    assert scan_texts(
        spark,
        [COPYRIGHT_HEADER + BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + clause],
    ) == [("BSD-3-Clause", "permissive")]


def test_handles_long_gaps_and_repeated_headers(spark):
    texts = [GNU_HEADER + GNU_TERMS * 5000 + GNU_APPENDIX, GNU_HEADER * 5000]
    assert scan_texts(spark, texts) == [("GPL-2.0", "copyleft")] * 2


def test_detects_notice_variants_but_not_incidental_mentions(spark):
    cases = {
        **ONE_LINE_NOTICES,
        "released   UNDER the mit licence": ("MIT", "permissive"),
        "// SPDX-License-Identifier: MIT\nint main() {}": ("MIT", "permissive"),
        "Subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.": (
            "MPL-2.0",
            "copyleft",
        ),
        "Use it under the GNU General Public License as published by the Free Software Foundation; either\n"
        "version 2 of the License, or (at your option) any later version.": (
            "GPL-2.0-or-later",
            "copyleft",
        ),
        "Under the GNU Lesser General Public License v2.1": ("LGPL-2.1", "copyleft"),
        "Code: MIT License. Text: CC BY-SA 4.0. Tools: MIT License.": (
            "MIT",
            "CC-BY-SA-4.0",
            "copyleft",
        ),
        "This is not licensed under the MIT License.": ("unclear",),
        "Parts were previously distributed under the GPL.": ("unclear",),
        "Licensed under the Frobnitz Terms.": ("unclear",),
        "They lost their driving licence. Er kam mit dem Zug. The Apache have land rights.": (
            "none",
        ),
    }
    assert dict(zip(cases, scan_texts(spark, cases))) == cases


def test_detects_line_wrapped_notices_and_notices_without_license_keyword(spark):
    cases = {
        "Text is available under the GFDL.": ("GFDL", "copyleft"),
        "Available under Apache 2.0.": ("Apache-2.0", "permissive"),
        "Published under MPL-2.0.": ("MPL-2.0", "copyleft"),
        "Provided under EPL-2.0.": ("EPL-2.0", "copyleft"),
        "Available under BSD-3-Clause.": ("BSD-3-Clause", "permissive"),
        "/* Placed in the public\n * domain */": ("Public-Domain", "public_domain"),
    }
    assert dict(zip(cases, scan_texts(spark, cases))) == cases


def expand_pattern(parsed_pattern) -> set[str]:
    """Return an example string for every combination of alternatives and optional parts in a parsed regex."""
    expansions = {""}
    for opcode, value in parsed_pattern:
        match opcode.name, value:
            case ("LITERAL", code_point) | ("RANGE", (code_point, _)):
                suffixes = {chr(code_point)}
            case "IN", members:
                suffixes = {
                    text for member in members for text in expand_pattern([member])
                }
            case "BRANCH", (_, branches):
                suffixes = {
                    text for branch in branches for text in expand_pattern(branch)
                }
            case "MAX_REPEAT", (min_repeats, _, subpattern):
                suffixes = {
                    text * repeats
                    for text in expand_pattern(subpattern)
                    for repeats in (min_repeats, max(min_repeats, 1))
                }
            case opcode_name, _:
                suffixes = {"ANY": {" "}, "AT": {""}}[opcode_name]
        expansions = {prefix + suffix for prefix in expansions for suffix in suffixes}
    return expansions


def test_prefilter_does_not_drop_any_catalog_sentence(spark):
    sentences = {
        text
        for pattern in COMMON_LICENSES.sentences.values()
        for text in expand_pattern(_parser.parse(pattern))
    }
    texts = sorted(
        sentences | {"\n * ".join(text.upper().split()) for text in sentences}
    )
    docs_df = create_documents_df(spark, [(None, text) for text in texts])
    with_prefilter, without_prefilter = (
        {row.text: row for row in scan_licenses(docs_df, catalog).collect()}
        for catalog in (COMMON_LICENSES, replace(COMMON_LICENSES, cue=""))
    )
    assert all(without_prefilter[text].license_sentences for text in texts)
    assert [
        text for text in texts if with_prefilter[text] != without_prefilter[text]
    ] == []


def test_edge_case_rows_have_no_license_and_long_texts_are_fully_scanned(spark):
    rng = random.Random(0)
    long_text = ". ".join(generate_text(rng, 5) for _ in range(40_000))
    texts = [
        f"{long_text}. All rights reserved",
        "MIT License. " * 5000,
        *NON_ALPHABETIC_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    assert (
        scan_texts(spark, texts)
        == [("All-Rights-Reserved", "proprietary"), ("MIT", "permissive")]
        + [("none",)] * 8
    )
    assert scan_texts(spark, []) == []


def test_supports_custom_catalog(spark):
    catalog = LicenseCatalog(
        "share",
        {"may": "you may share", "must": "you must share"},
        (("Own-SA", "may must"),),
    )
    texts = ["You may share. You must share!", "You must share. You may share!"]
    assert scan_texts(spark, texts, catalog=catalog) == [
        ("Own-SA", "copyleft"),
        ("unclear",),
    ]


def test_rules_reference_only_defined_sentences():
    referenced_steps = {
        step.rstrip("?") for _, steps in COMMON_LICENSES.rules for step in steps.split()
    }
    assert referenced_steps <= {*COMMON_LICENSES.sentences, PROSE, GAP}


def test_scans_sample_documents_without_python_udfs_or_shuffle(spark, sample_dir):
    expected = Counter()
    for row in read_sample_rows(sample_dir, "documents"):
        notices = sorted(
            (notice for notice in ONE_LINE_NOTICES if notice in row["text"]),
            key=row["text"].index,
        )
        expected[
            row["doc_id"], tuple(ONE_LINE_NOTICES[notice][0] for notice in notices)
        ] += 1
    licenses_df = queries.document_licenses(spark, sample_dir)
    assert to_multiset(licenses_df.select("doc_id", "licenses")) == expected
    assert not any(
        node in get_query_plan(licenses_df) for node in ("Python", "Arrow", "Exchange")
    )
