"""License families with their notice phrases, SPDX prefixes and reuse restriction scores."""

import re

UNKNOWN = "unknown"

# Scores range from 0 (no conditions) to 1 (no reuse). These are defaults for ranking documents, not legal advice.
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "apache": 0.2,
    "cc-by": 0.3,
    "mpl": 0.5,
    "epl": 0.5,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    UNKNOWN: 0.8,
    "cc-by-nd": 0.9,
    "cc-by-nc": 0.9,
    "reserved": 1.0,
}

# Maps common license notice phrases to their license family.
NOTICES = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "tous droits réservés": "reserved",
    "todos los derechos reservados": "reserved",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "creative commons attribution no derivative works": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "cc0 1.0": "public-domain",
    "released into the public domain": "public-domain",
}

# SPDX exceptions that allow linking, and the maximum restriction score for a license that has one.
LINKING_EXCEPTIONS = frozenset(
    [
        "classpath-exception-2.0",
        "gcc-exception-2.0",
        "gcc-exception-3.1",
        "llvm-exception",
        "linux-syscall-note",
    ]
)
RESTRICTION_WITH_EXCEPTION = 0.5

# Maps SPDX identifier prefixes to families. Most prefixes are the family name itself.
_FAMILIES = {family: family for family in RESTRICTION_SCORES} | {
    "0bsd": "bsd",
    "cc0": "public-domain",
    "unlicense": "public-domain",
}
_FAMILY_PREFIX_PATTERN = re.compile(
    f"({'|'.join(sorted(_FAMILIES, key=len, reverse=True))})(?=$|[-+.]|v?[0-9])"
)


def get_license_family(license_id: str) -> str:
    """Return the family of a lowercase SPDX identifier, such as `gpl` for `gpl-2.0-or-later`."""
    prefix_match = _FAMILY_PREFIX_PATTERN.match(license_id)
    return _FAMILIES[prefix_match[1]] if prefix_match else UNKNOWN
