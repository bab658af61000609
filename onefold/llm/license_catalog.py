"""Sentence patterns and sequence rules used to detect licenses.

Patterns match anywhere in a normalised sentence. Normalisation lowercases the text, replaces "licence"
with "license", and collapses each run of non-alphanumeric characters to one space, so "v2.0" becomes "v2 0".
"""

from dataclasses import dataclass

# Rule placeholders: PROSE matches a run of non-legal sentences, and GAP matches any sequence of sentences.
PROSE, GAP = "-", "..."


@dataclass(frozen=True)
class LicenseCatalog:
    """Patterns and rules for a license scan.

    `cue` is a prefilter regex that every lowercased legal sentence must match; other sentences are
    treated as prose. `sentences` maps sentence IDs to patterns, and the first match wins.
    `rules` pairs each license with a sequence of consecutive sentence IDs. A `?` suffix marks an ID as
    optional, and `PROSE` or `GAP` may appear between IDs. Rules run in order and consume the sentences
    they match, so longer variants must precede shorter ones.
    """

    cue: str
    sentences: dict[str, str]
    rules: tuple[tuple[str, str], ...]


# This prefilter is only an optimisation, so any text matching a pattern below must contain one of these keywords.
# It runs before normalisation, so each space in it matches any run of non-alphanumeric characters.
_LEGAL_KEYWORD_PATTERN = (
    "licen[cs]|copyright|rights|©|warrant|liab|permission|redistribut|public domain|creative commons"
    "|cc by|cc0|gpl|gfdl|bsd|apache|mpl [12]|epl [12]|advertising|as is|misrepresent|notice"
    "|(?:released|distributed|available|covered) (?:under|by)|verbatim|proxy can|releasing these"
).replace(" ", r"[^\p{L}0-9]*+")

_BOUNDED_WILDCARD = ".{0,200}"
_NEGATION_PATTERN = "(?:not|never|no longer|previously|formerly)"
_ISC_GRANT = (
    "permission to use copy modify and(?: or)? distribute this software for any purpose"
)
_VERSION = "(?: a?l?gpl)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
_GPL = "(?:general public license|gpl)"
_LGPL = "(?:(?:lesser|library) general public license|lgpl)"
_CC_BY = "(?:cc ?by|creative commons attribution|creativecommons org licenses by)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv[a-z]*)"

# Distinctive phrases from common licenses and from the one-line notices that reference them.
_SENTENCE_PATTERNS = {
    "denial": f"{_NEGATION_PATTERN} (?:be )?(?:licensed|released|distributed|available|covered) (?:under|by)",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "this permission notice shall be included in all copies",
    "isc_grant": f"{_ISC_GRANT} {_BOUNDED_WILDCARD}provided that",
    "bare_grant": _ISC_GRANT,
    "hpnd_grant": "permission to use copy modify and distribute this software and its documentation for any purpose",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features",
    "bsd_endorsement": f"to endorse or promote products derived from this software without {_BOUNDED_WILDCARD}permission",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unlicense": "free and unencumbered software released into the public domain|the unlicense",
    "gnu_pointer": (
        f"have received a copy of the gnu {_BOUNDED_WILDCARD}license|see the gnu {_BOUNDED_WILDCARD}license for more details|why not lgpl"
    ),
    "gnu_opening": "everyone is permitted to copy and distribute verbatim copies",
    "gnu_closing": (
        f"{_LGPL} instead of this license|hereby disclaims all copyright interest"
        "|proxy can decide whether future versions|releasing these examples in parallel"
    ),
    "compatibility": "secondary license means|gpl compatible (?:doesn t mean|licenses)",
    "gfdl": "gnu free documentation license|(?:under|license identifier) (?:the )?gfdl",
    "agpl_3": f"(?:affero general public license|agpl){_VERSION}3",
    "lgpl_3": f"{_LGPL}{_VERSION}3",
    "lgpl_2_1": f"{_LGPL}{_VERSION}2 1",
    "lgpl_2": f"{_LGPL}{_VERSION}2",
    "lgpl": _LGPL,
    "gpl_3_or_later": f"{_GPL}{_VERSION}3 {_BOUNDED_WILDCARD}later",
    "gpl_2_or_later": f"{_GPL}{_VERSION}2 {_BOUNDED_WILDCARD}later",
    "gpl_3": f"{_GPL}{_VERSION}3|version 3 of the gnu {_GPL}",
    "gpl_2": f"{_GPL}{_VERSION}2|version 2 of the gnu {_GPL}",
    "gpl_1": f"{_GPL}{_VERSION}1",
    "gpl": f"under (?:the terms of )?(?:the )?(?:gnu )?{_GPL}",
    "apache_2": "apache (?:software )?license (?:version |v ?)?2|(?:under|license|identifier) (?:the )?apache 2",
    "mpl_2": "mozilla public license (?:version |v ?)?2|(?:under|license|license identifier) (?:the )?mpl 2",
    "mpl_1_1": "mozilla public license (?:version |v ?)?1 1|(?:under|license|license identifier) (?:the )?mpl 1 1",
    "mpl_portions": f"portions created by {_BOUNDED_WILDCARD}are copyright",
    "epl_2": "eclipse public license (?:version |v ?)?2|(?:under|license identifier) (?:the )?epl 2",
    "epl_1": "eclipse public license (?:version |v ?)?1|(?:under|license identifier) (?:the )?epl 1",
    "psf_2": "python software foundation license (?:version |v ?)?2|license identifier psf 2",
    "boost": "boost software license|license identifier bsl 1 0",
    "mit": "mit license|(?:licensed under|released under|license identifier) (?:the )?mit|license mit$",
    "bsd_3": "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "bsd_2": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "isc": "isc license|license identifier isc",
    "cc_by_nc_sa": f"{_CC_BY} {_NC} {_SA}",
    "cc_by_nc_nd": f"{_CC_BY} {_NC} {_ND}",
    "cc_by_nc_4": f"{_CC_BY} {_NC} 4",
    "cc_by_nc": f"{_CC_BY} {_NC}",
    "cc_by_sa_4": f"{_CC_BY} {_SA} 4",
    "cc_by_sa": f"{_CC_BY} {_SA}",
    "cc_by_nd": f"{_CC_BY} {_ND}",
    "cc_by_4": f"{_CC_BY} 4",
    "cc_by": _CC_BY,
    "cc_zero": "cc0|creative commons zero",
    "public_domain": "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    "retained_notice": "all rights reserved are retained",
    "rights_reserved": "all rights reserved",
    "apache_terms": "in compliance with the license|obtain a copy of the license|see the license for the specific",
    "no_warranty": f"provided {_BOUNDED_WILDCARD}as is|as is basis|without (?:any )?warrant[a-z]*",
    "no_liability": f"in no event {_BOUNDED_WILDCARD}liable",
    "copyright": "^copyright|copyright (?:c )?[0-9]{4}",
}

# Licenses are named by SPDX identifier. The version is omitted if the notice does not state a recognised one.
_GNU_TITLES = (
    ("AGPL-3.0", "agpl_3"),
    ("LGPL-3.0", "lgpl_3"),
    ("LGPL-2.1", "lgpl_2_1"),
    ("LGPL-2.0", "lgpl_2"),
    ("GPL-3.0", "gpl_3"),
    ("GPL-2.0", "gpl_2"),
    ("GPL-1.0", "gpl_1"),
    ("GFDL", "gfdl"),
)

# The full text of a GNU license mentions other GNU licenses and includes a sample notice. The appendix may be missing.
_GNU_TEXTS = tuple(
    (name, f"{title} copyright? {PROSE}? gnu_opening {GAP} {closing_id}")
    for closing_id in ("gnu_closing", "no_liability")
    for name, title in _GNU_TITLES
)

_RULES = (
    *_GNU_TEXTS,
    ("MPL-1.1", f"mpl_1_1 {GAP} mpl_portions rights_reserved"),
    ("NCSA", f"{PROSE}? mit_grant bsd_source bsd_binary bsd_endorsement"),
    ("BSD-4-Clause", "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement"),
    ("BSD-3-Clause", "bsd_grant bsd_source bsd_binary bsd_endorsement"),
    ("BSD-2-Clause", "bsd_grant bsd_source bsd_binary"),
    ("MIT", "mit_grant mit_condition"),
    ("MIT-0", "mit_grant no_warranty"),
    ("ISC", "isc_grant no_warranty?"),
    ("0BSD", "bare_grant no_warranty"),
    ("HPND", "hpnd_grant"),
    ("Zlib", "zlib_grant zlib_origin"),
    ("Unlicense", "unlicense"),
    *_GNU_TITLES,
    ("LGPL", "lgpl"),
    ("GPL-3.0-or-later", "gpl_3_or_later"),
    ("GPL-2.0-or-later", "gpl_2_or_later"),
    ("GPL", "gpl"),
    ("Apache-2.0", "apache_2"),
    ("MPL-2.0", "mpl_2"),
    ("MPL-1.1", "mpl_1_1"),
    ("EPL-2.0", "epl_2"),
    ("EPL-1.0", "epl_1"),
    ("PSF-2.0", "psf_2"),
    ("BSL-1.0", "boost"),
    ("MIT", "mit"),
    ("BSD-3-Clause", "bsd_3"),
    ("BSD-2-Clause", "bsd_2"),
    ("ISC", "isc"),
    ("CC-BY-NC-SA", "cc_by_nc_sa"),
    ("CC-BY-NC-ND", "cc_by_nc_nd"),
    ("CC-BY-NC-4.0", "cc_by_nc_4"),
    ("CC-BY-NC", "cc_by_nc"),
    ("CC-BY-SA-4.0", "cc_by_sa_4"),
    ("CC-BY-SA", "cc_by_sa"),
    ("CC-BY-ND", "cc_by_nd"),
    ("CC-BY-4.0", "cc_by_4"),
    ("CC-BY", "cc_by"),
    ("CC0-1.0", "cc_zero"),
    ("Public-Domain", "public_domain"),
)

# "All rights reserved" directly before a grant is part of that license's header. Anywhere else it is reported separately.
COMMON_LICENSES = LicenseCatalog(
    _LEGAL_KEYWORD_PATTERN,
    _SENTENCE_PATTERNS,
    (
        *(
            (
                name,
                f"rights_reserved? {rule_spec}" if "_grant" in rule_spec else rule_spec,
            )
            for name, rule_spec in _RULES
        ),
        ("All-Rights-Reserved", "rights_reserved"),
    ),
)

# License categories, from most to least restrictive, each mapped to a regex over license names.
LICENSE_TERM_PATTERNS = {
    "proprietary": "All-Rights-Reserved",
    "non_commercial": "-NC",
    "no_derivatives": "-ND",
    "copyleft": "GPL|GFDL|MPL|EPL|-SA",
    "permissive": "MIT|BSD|BSL|HPND|ISC|NCSA|PSF|Zlib|Apache|CC-BY",
    "public_domain": "Unlicense|CC0|Public-Domain",
}
