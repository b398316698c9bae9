import pytest

from gridlake.llm import queries
from gridlake.llm.license_rules import LicenseRule
from gridlake.llm.licenses import scan_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    generate_prose,
)

# These test notices are abridged and their copyright holders are fictional.
BSD_GRANT = """/* Copyright 2001 Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must\n *    reproduce the above notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = (
    " * 3. No name may be used to endorse or promote products derived from it.\n"
)
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy of it.
#
# The above copyright notice and this permission notice shall be included in all copies.
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
GPL = """You can redistribute it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or any later version."""

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}
CASES = NOTICES | {
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: "BSD-3-Clause",
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: "BSD-2-Clause",
    MIT: "MIT",
    GPL: "GPL-2.0",
    "the GNU Lesser General Public Licence v2.1": "LGPL-2.1",
    "under version 3 of the GNU Affero General Public License": "AGPL-3.0",
    "Distributed under the GPL": "GPL",
    "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
    "subject to the terms of the Mozilla Public\nLicense, v. 2.0. If not": "MPL-2.0",
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0": "CC-BY-NC-SA-3.0",
    "see https://creativecommons.org/licenses/by/4.0/": "CC-BY-4.0",
    "RELEASED!! under### the | MIT$$$ LICENCE": "MIT",
    "This is hereby placed in the public domain": "Public-Domain",
    "Released under the MIT License\nPictures: CC BY-ND": "CC-BY-ND",
    f"{generate_prose(1, 50_000)}\nReleased under the MIT License.": "MIT",
    "This is not licensed under the MIT License.": None,
    "It is not released under the Apache License 2.0.": None,
    "Er kam mit Licence und Pass. A driving license is under the mat.": None,
}


def test_detects_license_notices_without_false_positives(spark):
    actual = collect_column(
        scan_licenses(make_documents_df(spark, [*CASES, *EDGE_CASE_TEXTS])), "license"
    )
    assert actual == [*CASES.values(), *[None] * len(EDGE_CASE_TEXTS)]


def test_rule_requires_sentences_in_order(spark):
    texts = [
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        MIT + MIT,
        None,
    ]
    complete_row, reordered_row, repeated_row, null_row = (
        scan_licenses(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert (
        " ".join(complete_row.sentence_ids)
        == "reserved bsd_grant bsd_source bsd_binary bsd_endorse"
    )
    assert complete_row.licenses == ["BSD-3-Clause", "All-Rights-Reserved"]
    assert (complete_row.category, complete_row.needs_review) == ("permissive", False)
    assert (reordered_row.licenses, reordered_row.needs_review) == (
        ["All-Rights-Reserved"],
        True,
    )
    assert (repeated_row.licenses, repeated_row.needs_review) == (["MIT"], False)
    assert null_row[-5:] == ([], [], None, None, False)


def test_rejects_rule_with_unknown_sentence_id(spark):
    with pytest.raises(ValueError, match="unheard_of"):
        scan_licenses(
            make_documents_df(spark, []), [LicenseRule("X", "permissive", "unheard_of")]
        )


def test_query_detects_notices_in_sample(spark, sample, sample_texts):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    actual = collect_column(queries.license_findings(spark, sample), "licenses")
    assert any(actual)
    for text, names in zip(sample_texts, actual, strict=True):
        expected = {
            name
            for notice, name in NOTICES.items()
            if normalize(notice) in normalize(text)
        }
        assert set(filter(None, names.split(","))) == expected
