"""Tests for detecting licence notices, headers and texts, using real licence wording and fictional copyright holders."""

import textwrap

from epizone.llm.licences import scan_licences
from tests.llm.texts import collect_sorted_by_id, get_physical_plan

COPYRIGHT_NOTICE = "Copyright (c) 2021 Example Widgets Inc. All rights reserved."
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
BSD_CLAUSES = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither name may be used to endorse or promote products derived from this software without permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".',
]
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version."
)


def format_block_comment(*sentences):
    return (
        "/*\n"
        + textwrap.indent(textwrap.fill(" ".join(sentences), 50), " * ")
        + "\n */\nint main() {}"
    )


LICENCE_CASES = [
    ("Some prose.\nReleased under the MIT License.", ["MIT"], "permissive"),
    (
        "LICENSED!! UNDER!! THE!! APACHE!! LICENCE,!! VERSION!! 2.0.!!",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        format_block_comment(GNU_HEADER.format("General Public License", 2)),
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        GNU_HEADER.format("Lesser General Public License", 2.1),
        ["LGPL-2.1-or-later"],
        "weak-copyleft",
    ),
    ("Distributed under AGPLv3", ["AGPL-3.0-only"], "copyleft"),
    (
        "This Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main() {}",
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"], "permissive"),
    (
        "Licensed under CC BY-NC 4.0. Code is released under MIT.",
        ["CC-BY-NC-4.0", "MIT"],
        "non-commercial",
    ),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 licence",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("Released under the MIT License. " * 3, ["MIT"], "permissive"),
    (
        "filler " * 50_000 + "and it is dedicated to the public domain.",
        ["LicenseRef-Public-Domain"],
        "public-domain",
    ),
    (format_block_comment(COPYRIGHT_NOTICE, *MIT), ["MIT"], "permissive"),
    (format_block_comment(MIT[0], MIT[2]), ["MIT-0"], "permissive"),
    (
        format_block_comment(
            *MIT[:2], "The Software shall be used for Good, not Evil.", MIT[2]
        ),
        ["JSON"],
        "permissive",
    ),
    (
        format_block_comment(COPYRIGHT_NOTICE, *BSD_CLAUSES),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        format_block_comment(*BSD_CLAUSES[:3], BSD_CLAUSES[4]),
        ["BSD-2-Clause"],
        "permissive",
    ),
    (COPYRIGHT_NOTICE, ["LicenseRef-All-Rights-Reserved"], "proprietary"),
    (
        format_block_comment(*MIT[:2], "The Software may not be sold.", MIT[2]),
        [],
        "unrecognised",
    ),
    (format_block_comment(*reversed(MIT)), [], "unrecognised"),
    ("This is not licensed under the MIT License.", [], "unrecognised"),
    ("She studied at MIT under a kind teacher, and bought a reliable car.", [], "none"),
    ("He writes software, and asks for permission first.", [], "none"),
    (None, [], "none"),
    ("", [], "none"),
]


def test_detects_licences_and_categories(documents):
    scanned_df = scan_licences(documents([case[0] for case in LICENCE_CASES]))
    actual = collect_sorted_by_id(
        scanned_df, "licences", "licence_category", "licence_sentences"
    )
    assert [row[:2] for row in actual] == [case[1:] for case in LICENCE_CASES]
    assert actual[13][2] == [
        "Copyright",
        "RightsReserved",
        "MitGrant",
        "MitNotice",
        "AsIs",
    ]


def test_preserves_edge_case_rows_without_python_udfs_or_shuffle(cluttered):
    scanned_df = scan_licences(cluttered)
    assert not any(
        operator in get_physical_plan(scanned_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert scanned_df.columns == [
        *cluttered.columns,
        "licence_category",
        "licence_sentences",
    ]
    assert (
        scanned_df.filter("size(licences) = 0 AND licence_category = 'none'").count()
        == cluttered.count()
    )
