"""Text templates for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text that assigns `label` to spans with a match score of at least `min_score`."""

    label: str
    text: str
    min_score: float = 1.0


# Phrases for which every occurrence is counted.
BASE_PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# Creative Commons conditions beyond attribution, with their names across licence versions.
_CC_CONDITIONS = {
    "nc": ["NonCommercial"],
    "nc-nd": ["NonCommercial-NoDerivatives", "NonCommercial-NoDerivs"],
    "nc-sa": ["NonCommercial-ShareAlike"],
    "nd": ["NoDerivatives", "NoDerivs"],
    "sa": ["ShareAlike"],
}

# SPDX identifier prefix per label. Creative Commons identifiers already match the short names.
_SPDX_IDENTIFIERS = {
    "agpl": "AGPL",
    "apache-2.0": "Apache-2.0",
    "bsd": "BSD",
    "gpl": "GPL",
    "gpl-2.0": "GPL-2.0",
    "gpl-3.0": "GPL-3.0",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl-2.0": "MPL-2.0",
    "unlicense": "Unlicense",
}

# Format strings for the ways a notice can state its GPL version.
_GPL_VERSIONS = (
    "GNU General Public License, version {}",
    "GNU General Public License v{}",
    "GNU General Public License as published by the Free Software Foundation; either version {}",
    "GNU General Public License as published by the Free Software Foundation; version {}",
)

# Common licence names (exact match) and their standard notices (fuzzy match).
LICENSE_NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied.",
        0.7,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.7,
    ),
    Template("cc-by", "Creative Commons Attribution"),
    *(Template(f"cc-by-{code}", f"CC BY-{code}") for code in _CC_CONDITIONS),
    *(
        Template(f"cc-by-{code}", f"Creative Commons Attribution-{name}")
        for code, names in _CC_CONDITIONS.items()
        for name in names
    ),
    Template("cc0", "CC0 1.0"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        0.7,
    ),
    *(
        Template(f"gpl-{n}.0", pattern.format(n))
        for n in (2, 3)
        for pattern in _GPL_VERSIONS
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        0.7,
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        0.7,
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        0.8,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.8,
    ),
    *(
        Template(label, f"SPDX-License-Identifier: {identifier}")
        for label, identifier in _SPDX_IDENTIFIERS.items()
    ),
)
