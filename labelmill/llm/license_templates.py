"""Default notice templates for license detection, labelled with their SPDX identifiers."""

from collections.abc import Iterator
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, NO_DERIVATIVES, NON_COMMERCIAL, PROPRIETARY = (
    CATEGORIES
)


class LicenseTemplate(NamedTuple):
    """One variant of a license notice, with its license identifier and category."""

    license: str
    category: str
    text: str


# Each license's SPDX identifier, category and name as used in one-line notices.
_LICENSE_NAMES = (
    ("Apache-2.0", PERMISSIVE, "the Apache License, Version 2.0"),
    ("BSD-2-Clause", PERMISSIVE, "the BSD 2-Clause License"),
    ("BSD-3-Clause", PERMISSIVE, "the BSD 3-Clause License"),
    ("ISC", PERMISSIVE, "the ISC License"),
    ("MIT", PERMISSIVE, "the MIT License"),
    ("AGPL-3.0", COPYLEFT, "the GNU Affero General Public License, version 3"),
    ("GPL-2.0", COPYLEFT, "the GNU General Public License, version 2"),
    ("GPL-3.0", COPYLEFT, "the GNU General Public License, version 3"),
    ("LGPL-2.1", COPYLEFT, "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", COPYLEFT, "the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", COPYLEFT, "the Mozilla Public License, version 2.0"),
    ("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0"),
)

# Creative Commons variants: abbreviation, full name and category.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", NO_DERIVATIVES),
    ("BY-NC", "Attribution-NonCommercial", NON_COMMERCIAL),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", NON_COMMERCIAL),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", NON_COMMERCIAL),
)

# Grant clauses from the license texts and their standard file headers.
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) "
    "any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: Redistributions of source code must retain the "
    "above copyright notice, this list of conditions and the following disclaimer. Redistributions in "
    "binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution."
)
_GRANT_TEMPLATES = (
    LicenseTemplate(
        "Apache-2.0",
        PERMISSIVE,
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_CONDITIONS),
    LicenseTemplate(
        "BSD-3-Clause",
        PERMISSIVE,
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ),
    LicenseTemplate(
        "ISC",
        PERMISSIVE,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice "
        "appear in all copies.",
    ),
    LicenseTemplate(
        "MIT",
        PERMISSIVE,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        'and associated documentation files (the "Software"), to deal in the Software without '
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "AGPL-3.0", COPYLEFT, _GNU_HEADER.format("Affero General Public License", "3")
    ),
    LicenseTemplate(
        "GPL-2.0", COPYLEFT, _GNU_HEADER.format("General Public License", "2")
    ),
    LicenseTemplate(
        "GPL-3.0", COPYLEFT, _GNU_HEADER.format("General Public License", "3")
    ),
    LicenseTemplate(
        "LGPL-2.1", COPYLEFT, _GNU_HEADER.format("Lesser General Public License", "2.1")
    ),
    LicenseTemplate(
        "LGPL-3.0", COPYLEFT, _GNU_HEADER.format("Lesser General Public License", "3")
    ),
    LicenseTemplate(
        "MPL-2.0",
        COPYLEFT,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        PUBLIC_DOMAIN,
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", PROPRIETARY, "All rights reserved."
    ),
)


def _one_line_notices() -> Iterator[LicenseTemplate]:
    licenses = list(_LICENSE_NAMES)
    for abbreviation, full_name, category in _CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            licenses.append(
                (
                    f"CC-{abbreviation}-{version}",
                    category,
                    f"CC {abbreviation} {version}",
                )
            )
            licenses.append(
                (
                    f"CC-{abbreviation}-{version}",
                    category,
                    f"a Creative Commons {full_name} {version}",
                )
            )
    for spdx_id, category, name in licenses:
        yield LicenseTemplate(spdx_id, category, f"Licensed under {name}")
        yield LicenseTemplate(spdx_id, category, f"Released under {name}")
        yield LicenseTemplate(spdx_id, category, f"SPDX-License-Identifier: {spdx_id}")


TEMPLATES = tuple(dict.fromkeys([*_one_line_notices(), *_GRANT_TEMPLATES]))
