"""License detection by an ordered list of (phrase, version) pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from codetrail.functions.text import as_text, col, contains_any

UNKNOWN_LICENSE = "Unknown License"

# The license list, in match order: (label, phrase, version).  A file carries
# the first label whose phrase and version both occur in it (case-sensitive);
# an empty version always matches.  GPL-1.0 comes before GPL-2.0/3.0, so a
# GPL text that also mentions "Version 1" is labelled GPL-1.0.
LICENSES = (
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE", "Version 3"),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE", "Version 1"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE", "Version 2"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE", "Version 3"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE", "Version 2.1"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE", "Version 3.0"),
    ("MPL-1.0", "Mozilla Public License Version 1.0", ""),
    ("MPL-1.1", "Mozilla Public License Version 1.1", ""),
    ("MPL-2.0", "Mozilla Public License Version 2.0", ""),
    ("Apache-1.0", "Copyright (c) 1995-1999 The Apache Group. All rights reserved.", ""),
    ("Apache-1.1", "Apache License 1.1", ""),
    ("Apache-2.0", "Apache License", "Version 2.0"),
    ("MIT", "MIT License", ""),
    ("ZPL-1.1", "Zope Public License", "Version 1.1"),
    ("ZPL-2.0", "Zope Public License", "Version 2.0"),
    ("ZPL-2.1", "Zope Public License", "Version 2.1"),
    ("The Unlicense", "This is free and unencumbered software released into the public domain.", ""),
)

# Path words that mark a license file (case-sensitive substrings).
LICENSE_PATH_WORDS = ("LICENSE", "license", "License")


def license_label(content: "str | Column", licenses=LICENSES) -> Column:
    """Label of binary ``content``: first matching license, else 'Unknown License'.

    One ``CASE WHEN`` chain evaluated in generated code; null content matches
    nothing and so is 'Unknown License'.
    """
    text = as_text(content)
    expr = None
    for label, phrase, version in licenses:
        cond = text.contains(phrase)
        if version:
            cond = cond & text.contains(version)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(UNKNOWN_LICENSE)


def is_license_path(path: "str | Column") -> Column:
    return contains_any(col(path), LICENSE_PATH_WORDS)
