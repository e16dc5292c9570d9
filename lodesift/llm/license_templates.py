"""Text templates for common license notices."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and the key phrases that a similar text must contain to match it."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that unambiguously identify a license, mapped to its label.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Creative Commons conditions in addition to attribution, their spellings, and license versions.
_CC_LICENSES = ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
_CONDITION_NAMES = {
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "SA": ("ShareAlike", "Share Alike"),
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# SPDX identifiers mapped to labels. Creative Commons identifiers are the usual abbreviations.
_SPDX_LABELS = {
    "AGPL-3.0": "agpl-3",
    "Apache-2.0": "apache-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "CC0-1.0": "cc0",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "ISC": "isc",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3",
    "MIT": "mit",
    "MPL-2.0": "mpl-2",
    "Unlicense": "unlicense",
}


def _build_gnu_templates(
    label: str, name: str, version: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    key_phrases = (name, f"version {version}")
    full_notice = (
        f"you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License"
    )
    short_notice = f"licensed under the {name}, version {version}"
    return LicenseTemplate(label, full_notice, key_phrases), LicenseTemplate(
        label, short_notice, key_phrases
    )


def _build_cc_templates(*conditions: str) -> Iterator[LicenseTemplate]:
    """Yield name, URL and abbreviation templates for any version of a Creative Commons license."""
    code = "-".join(["BY", *conditions])
    label = f"cc-{code.lower()}"
    for words in product(*(_CONDITION_NAMES[condition] for condition in conditions)):
        name = "-".join(["Creative Commons Attribution", *words])
        yield LicenseTemplate(label, f"{name} License", (name,))
    # Require a version for plain "cc by", which also occurs in ordinary English.
    abbreviations = (
        [f"CC {code}"]
        if conditions
        else [f"CC BY {version}" for version in _CC_VERSIONS]
    )
    for phrase in (f"creativecommons.org/licenses/{code}", *abbreviations):
        if phrase.lower().replace("-", " ") not in BASE_PHRASES:
            yield LicenseTemplate(label, phrase, (phrase,))


def _build_spdx_template(label: str, identifier: str) -> LicenseTemplate:
    line = f"SPDX-License-Identifier: {identifier}"
    return LicenseTemplate(label, line, (line,))


# The recommended notice for each license, or the opening sentence of its text.
TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("apache.org/licenses/LICENSE-2.0",),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("for any purpose", "without fee", "hereby granted"),
    ),
    *_build_gnu_templates("gpl-2", "GNU General Public License", "2"),
    *_build_gnu_templates("gpl-3", "GNU General Public License", "3"),
    *_build_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("lgpl-3", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("agpl-3", "GNU Affero General Public License", "3"),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)),
    *(
        template
        for conditions in _CC_LICENSES
        for template in _build_cc_templates(*conditions)
    ),
    *(
        _build_spdx_template(label, identifier)
        for identifier, label in _SPDX_LABELS.items()
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("All rights reserved",)
    ),
)
