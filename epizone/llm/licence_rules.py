"""Sentence patterns for licence detection, and rules that map sentence sequences to licences.

Patterns match normalised sentences: lower-case ASCII words and numbers separated by single spaces, with
"licence" spelled "license". Each pattern must contain one of ``LEGAL_KEYWORDS`` or ``OTHER_KEYWORDS``.
"""

from typing import NamedTuple

# A sentence that has one of these but matches no pattern is an unknown legal sentence, which breaks any rule match.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "warrant",
    "liab",
    "permission",
    "redistribut",
    "software",
)
OTHER_KEYWORDS = ("under", "domain")

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "weak-copyleft",
    "permissive",
    "public-domain",
)


class LicenceRule(NamedTuple):
    """Maps a sequence of consecutive sentence IDs to an SPDX identifier. A ``?`` suffix marks an optional sentence."""

    licence: str
    category: str
    sentences: str


def _word_gap_pattern(max_words: int) -> str:
    return rf"(?:\w+ ){{0,{max_words}}}?"


# Matches the grant phrase that precedes a licence name, such as "released under".
GRANT_PATTERN = (
    r"(?<!not )(?<!not be )(?<!never )(?<!no longer )(?<!n t )"
    r"(?:(?:license[ds]|released|distributed|available|published|provided|offered|covered|governed|modify it|subject) "
    rf"{_word_gap_pattern(5)}(?:under|by|to the terms) {_word_gap_pattern(14)}|spdx license identifier {_word_gap_pattern(8)}|^license (?:the )?)"
)


def _with_grant_prefix(name_pattern: str) -> str:
    return f"{GRANT_PATTERN}(?:{name_pattern})"


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"(?:version |v ?)?{major}" + (
        r"(?: 0)?(?! [1-9]\b)" if minor == "0" else f" {minor}"
    )


# Sentences from licence texts and standard headers, in their usual order of appearance.
SENTENCE_PATTERNS = {
    "Copyright": r"copyright (?:c )?(?:19|20)\d\d",
    "RightsReserved": "all rights reserved",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "copyright notice and this permission notice (?:including the next paragraph )?shall be included",
    "GoodNotEvil": "the software shall be used for good not evil",
    "BoostGrant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "BoostNotice": "the copyright notices in the software and this entire statement",
    "IscGrant": "to use copy modify and (?:or )?distribute this software for any purpose with or without fee",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain",
    "BsdBinary": "redistributions in binary form must reproduce",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose including commercial",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "Unencumbered": "this is free and unencumbered software released into the public domain",
    "AsIs": f"software is provided {_word_gap_pattern(8)}as is",
    "Dedication": "(?<!not )(?:dedicated|released|placed) (?:to|in|into) the public domain",
}

# Licences that can be granted by name in a single sentence.
NAMED_LICENCES = {
    "MIT": ("permissive", "mit(?= license| or | and |$)|expat license"),
    "Apache-2.0": (
        "permissive",
        f"apache (?:software )?(?:license )?{_version_pattern('2.0')}",
    ),
    "BSD-3-Clause": (
        "permissive",
        "bsd 3 clause|(?:3 clause|new|revised|modified) bsd",
    ),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    "ISC": ("permissive", "isc(?= license|$)"),
    "Zlib": ("permissive", "zlib(?= license|$)"),
    "BSL-1.0": ("permissive", "boost software license|bsl 1 0"),
    "MPL-2.0": (
        "weak-copyleft",
        f"(?:mozilla public license|mpl) ?{_version_pattern('2.0')}",
    ),
    "EPL-1.0": (
        "weak-copyleft",
        f"(?:eclipse public license|epl) ?{_version_pattern('1.0')}",
    ),
    "EPL-2.0": (
        "weak-copyleft",
        f"(?:eclipse public license|epl) ?{_version_pattern('2.0')}",
    ),
    "CC0-1.0": ("public-domain", "cc0|creative commons zero"),
    "Unlicense": ("public-domain", "unlicense"),
}
GNU_FAMILIES = {
    "GPL": (
        "copyleft",
        "(?<!lesser )(?<!library )(?<!affero )general public license|gpl",
        ("2.0", "3.0"),
    ),
    "LGPL": (
        "weak-copyleft",
        "(?:lesser|library) general public license|lgpl",
        ("2.0", "2.1", "3.0"),
    ),
    "AGPL": ("copyleft", "affero general public license|agpl", ("3.0",)),
}
CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
CC_CATEGORIES = {
    (): "permissive",
    ("SA",): "copyleft",
    ("ND",): "no-derivatives",
    ("NC",): "non-commercial",
    ("NC", "SA"): "non-commercial",
    ("NC", "ND"): "non-commercial",
}
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_gnu_licences() -> dict[str, tuple[str, str]]:
    publisher = (
        r"(?:\w*gpl |as published by the free software foundation (?:either )?)?"
    )
    or_later = f" {_word_gap_pattern(9)}later"
    licences = {}
    for family, (category, name_pattern, versions) in GNU_FAMILIES.items():
        for version in versions:
            versioned_pattern = (
                rf"(?:{name_pattern}) ?{publisher}{_version_pattern(version)}\b"
            )
            licences[f"{family}-{version}-only"] = (
                category,
                f"{versioned_pattern}(?!{or_later})",
            )
            licences[f"{family}-{version}-or-later"] = (
                category,
                versioned_pattern + or_later,
            )
    return licences


def _build_creative_commons_licences() -> dict[str, tuple[str, str]]:
    licences = {}
    for terms, category in CC_CATEGORIES.items():
        name_pattern = " ".join(
            ["(?:cc|creative commons) (?:by|attribution)", *map(CC_TERMS.get, terms)]
        )
        for version in CC_VERSIONS:
            licences["-".join(["CC-BY", *terms, version])] = (
                category,
                f"{name_pattern} (?:license )?{_version_pattern(version)}",
            )
    return licences


NAMED_LICENCES |= _build_gnu_licences() | _build_creative_commons_licences()
SENTENCE_PATTERNS |= {
    f"Grants{licence}": _with_grant_prefix(pattern)
    for licence, (_, pattern) in NAMED_LICENCES.items()
}

# Rules are applied in this order, and each consumes the sentences it matches.
RULES = (
    LicenceRule("JSON", "permissive", "MitGrant MitNotice GoodNotEvil AsIs"),
    LicenceRule("MIT", "permissive", "MitGrant MitNotice AsIs"),
    LicenceRule("MIT-0", "permissive", "MitGrant AsIs"),
    LicenceRule("BSL-1.0", "permissive", "BoostGrant BoostNotice AsIs?"),
    LicenceRule("ISC", "permissive", "IscGrant AsIs?"),
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement AsIs?",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdEndorsement AsIs?",
    ),
    LicenceRule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary AsIs"),
    LicenceRule("Zlib", "permissive", "ZlibGrant ZlibOrigin"),
    LicenceRule("Unlicense", "public-domain", "Unencumbered Dedication"),
    *(
        LicenceRule(licence, category, f"Grants{licence}")
        for licence, (category, _) in NAMED_LICENCES.items()
    ),
    LicenceRule("LicenseRef-Public-Domain", "public-domain", "Dedication"),
)
# "All rights reserved" precedes most licences, so this rule applies only when no other rule matches.
FALLBACK_RULE = LicenceRule(
    "LicenseRef-All-Rights-Reserved", "proprietary", "RightsReserved"
)
