"""Default notice templates for license detection."""

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """The standard notice ``text`` for the license ``label``. Square brackets mark mandatory key phrases."""

    label: str
    text: str


# Names of the most common licenses.
LICENSE_NAMES = (
    LicenseNotice("mit", "[MIT License]"),
    LicenseNotice("apache", "[Apache License]"),
    LicenseNotice("gpl", "[General Public License]"),
)

# Excerpts from license texts and their standard file headers.
STANDARD_WORDINGS = (
    LicenseNotice("agpl", "under the terms of the GNU [Affero General Public License]"),
    LicenseNotice("all-rights-reserved", "[All rights reserved]"),
    LicenseNotice("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseNotice(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are [permitted]",
    ),
    LicenseNotice("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    LicenseNotice(
        "gpl-2.0", "licensed under the [GNU General Public License], [version 2]"
    ),
    LicenseNotice(
        "gpl-2.0",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    LicenseNotice(
        "gpl-3.0", "licensed under the [GNU General Public License], [version 3]"
    ),
    LicenseNotice(
        "gpl-3.0",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    LicenseNotice(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any [purpose with]",
    ),
    LicenseNotice("lgpl", "under the terms of the GNU [Lesser General Public License]"),
    LicenseNotice(
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy] of this software",
    ),
    LicenseNotice("mpl", "subject to the terms of the [Mozilla Public License]"),
    LicenseNotice(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

CREATIVE_COMMONS = tuple(
    LicenseNotice(f"cc-{terms}", f"Licensed under [CC {terms} {version}]")
    for terms in ("by", "by-nc", "by-nc-nd", "by-nc-sa", "by-nd", "by-sa")
    for version in ("2.0", "3.0", "4.0")
)

SPDX_TAGS = tuple(
    LicenseNotice(label, f"[SPDX-License-Identifier: {label}]")
    for label in (
        "agpl",
        "apache-2.0",
        "bsd",
        "cc0",
        "gpl-2.0",
        "gpl-3.0",
        "isc",
        "lgpl",
        "mit",
        "mpl",
        "unlicense",
    )
)

STANDARD_NOTICES = LICENSE_NAMES + STANDARD_WORDINGS + CREATIVE_COMMONS + SPDX_TAGS
