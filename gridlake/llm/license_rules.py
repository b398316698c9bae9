"""Sentence patterns for license notices, and rules that map sentence sequences to licenses."""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = CATEGORIES


@dataclass(frozen=True)
class LicenseRule:
    """Matches a license when the space-separated ids in ``sentences`` appear consecutively."""

    license: str
    category: str
    sentences: str


# Prefilter: only sentences containing one of these are scanned. Every known sentence contains one.
LICENSE_KEYWORDS = (
    "licen",
    "rights",
    "reserved",
    "warrant",
    "permission",
    "redistribut",
    "endorse",
    "domain",
    "commons",
    "gpl",
    r"cc\W{0,4}(?:by|0)",
    "advertising",
)

_VERSION_PREFIX_PATTERN = "(?:version |v ?)?"
_UNDER_TERMS_PATTERN = "under (?:the terms of )?(?:the |an? )?"

# Title pattern and versions for each GNU license.
_GNU_LICENSES = {
    "AGPL": ("affero general public license", ("3.0",)),
    "LGPL": ("(?:lesser|library) general public license", ("2.0", "2.1", "3.0")),
    "GPL": ("gnu general public license", ("2.0", "3.0")),
}

# Creative Commons license categories, and the pattern for each license condition.
_CC_LICENSE_CATEGORIES = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}
_CC_CONDITION_PATTERNS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_VERSIONS = ("3.0", "4.0")


def _build_version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"{major}(?: 0)?(?! 1\\b)" if minor == "0" else f"{major} {minor}"


def _build_gnu_notices() -> list[tuple[str, str, str]]:
    notices = []
    for short_name, (title, versions) in _GNU_LICENSES.items():
        name = f"(?:{title}|(?:{_UNDER_TERMS_PATTERN}|gnu |license |identifier ){short_name.lower()})"
        separator = "(?: as published by the free software foundation)?(?: either)? ?"
        for version in versions:
            version_pattern = (
                f"{_VERSION_PREFIX_PATTERN}{_build_version_pattern(version)}"
            )
            pattern = f"{name}{separator}{version_pattern}|{version_pattern} of the (?:gnu )?{title}"
            notices.append((f"{short_name}-{version}", COPYLEFT, pattern))
        unversioned_pattern = rf"(?<!\d of the )(?<!\d of the gnu ){name}(?!{separator}{_VERSION_PREFIX_PATTERN}[23]\b)"
        notices.append((short_name, COPYLEFT, unversioned_pattern))
    return notices


def _build_cc_notices() -> list[tuple[str, str, str]]:
    notices = []
    extra_conditions = "|".join(
        pattern for code, pattern in _CC_CONDITION_PATTERNS.items() if code != "BY"
    )
    for code, category in _CC_LICENSE_CATEGORIES.items():
        conditions = " ".join(_CC_CONDITION_PATTERNS[part] for part in code.split("-"))
        name = rf"(?:cc|creative ?commons(?: org licenses)?) {conditions}(?! (?:{extra_conditions})\b)"
        for version in _CC_VERSIONS:
            versioned_pattern = (
                f"{name} {_VERSION_PREFIX_PATTERN}{_build_version_pattern(version)}"
            )
            notices.append((f"CC-{code}-{version}", category, versioned_pattern))
        notices.append(
            (f"CC-{code}", category, rf"{name}(?! {_VERSION_PREFIX_PATTERN}[34]\b)")
        )
    return notices


def _build_grant_pattern(name: str) -> str:
    """Build a regex matching a sentence that grants a license by its short name."""
    return (
        f"{_UNDER_TERMS_PATTERN}(?:{name}) license|(?:licensed {_UNDER_TERMS_PATTERN}|license |identifier )(?:{name})"
        f"|(?:{name}) licensed|^(?:the )?(?:{name}) license(?: (?:{name}))?(?:$| copyright)"
    )


# Single-sentence license notices, as (SPDX id, category, pattern).
_NOTICES = (
    ("MIT", PERMISSIVE, _build_grant_pattern("mit")),
    ("ISC", PERMISSIVE, _build_grant_pattern("isc")),
    ("Zlib", PERMISSIVE, _build_grant_pattern("zlib")),
    (
        "BSD-3-Clause",
        PERMISSIVE,
        _build_grant_pattern("bsd 3 clause|(?:3 clause|new|modified) bsd"),
    ),
    (
        "BSD-2-Clause",
        PERMISSIVE,
        _build_grant_pattern("bsd 2 clause|(?:2 clause|simplified) bsd"),
    ),
    (
        "Apache-2.0",
        PERMISSIVE,
        f"apache license {_VERSION_PREFIX_PATTERN}2|{_build_grant_pattern('apache 2(?: 0)?')}",
    ),
    (
        "BSL-1.0",
        PERMISSIVE,
        f"{_UNDER_TERMS_PATTERN}boost software license|{_build_grant_pattern('bsl 1 0')}",
    ),
    (
        "MPL-2.0",
        COPYLEFT,
        f"mozilla public license {_VERSION_PREFIX_PATTERN}2|{_build_grant_pattern('mpl 2(?: 0)?')}",
    ),
    (
        "EPL-2.0",
        COPYLEFT,
        f"eclipse public license {_VERSION_PREFIX_PATTERN}2|{_build_grant_pattern('epl 2(?: 0)?')}",
    ),
    ("CC0-1.0", PUBLIC_DOMAIN, "cc0|creative ?commons (?:zero|org publicdomain zero)"),
    (
        "Unlicense",
        PUBLIC_DOMAIN,
        f"(?:{_UNDER_TERMS_PATTERN}|identifier )unlicense|free and unencumbered",
    ),
    *_build_gnu_notices(),
    *_build_cc_notices(),
)

# Maps sentence ids to the patterns searched for in normalized sentences. Entries that are not
# named after a license quote the standard MIT, ISC and BSD license texts.
SENTENCE_PATTERNS = {name: pattern for name, _, pattern in _NOTICES} | {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "this permission notice shall be included in all copies",
    "mit_as_is": "software is provided as is without warranty of any kind",
    "isc_grant": "distribute this software for any purpose with or without fee is hereby granted",
    "isc_notice": "copyright notice and this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use",
    "bsd_endorse": "be used to endorse or promote products derived",
    "dedication": "(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "reserved": "all rights reserved",
}

# The first matching rule consumes its sentences, so longer sequences precede those they contain.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorse",
    ),
    LicenseRule(
        "BSD-3-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary bsd_endorse"
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary"),
    LicenseRule("MIT", PERMISSIVE, "mit_grant mit_notice mit_as_is"),
    LicenseRule("MIT", PERMISSIVE, "mit_grant mit_notice"),
    LicenseRule("MIT-0", PERMISSIVE, "mit_grant mit_as_is"),
    LicenseRule("ISC", PERMISSIVE, "isc_grant isc_notice"),
    LicenseRule("0BSD", PERMISSIVE, "isc_grant"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "Unlicense dedication"),
    *(LicenseRule(name, category, name) for name, category, _ in _NOTICES),
    LicenseRule("Public-Domain", PUBLIC_DOMAIN, "dedication"),
    LicenseRule("All-Rights-Reserved", PROPRIETARY, "reserved"),
)
