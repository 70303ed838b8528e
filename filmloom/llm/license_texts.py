"""Text templates for detecting common licenses, labelled with their SPDX identifiers."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = CATEGORIES


class LicenseTemplate(NamedTuple):
    """A reference text for a license: an SPDX tag, one-line notice, file header or full text.

    ``min_dice`` raises the Dice similarity threshold for templates in which every word matters.
    """

    license: str
    category: str
    text: str
    min_dice: float = 0.0


# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    ("MIT", PERMISSIVE): ["the MIT License"],
    ("ISC", PERMISSIVE): ["the ISC License"],
    ("BSD-2-Clause", PERMISSIVE): ["the BSD 2-Clause License"],
    ("BSD-3-Clause", PERMISSIVE): ["the BSD 3-Clause License"],
    ("Apache-2.0", PERMISSIVE): [
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ],
    ("MPL-2.0", COPYLEFT): ["the Mozilla Public License, version 2.0"],
    ("GPL-2.0", COPYLEFT): [
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
    ],
    ("GPL-3.0", COPYLEFT): [
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
    ],
    ("LGPL-2.1", COPYLEFT): ["the GNU Lesser General Public License, version 2.1"],
    ("LGPL-3.0", COPYLEFT): ["the GNU Lesser General Public License, version 3"],
    ("AGPL-3.0", COPYLEFT): ["the GNU Affero General Public License, version 3"],
    ("CC0-1.0", PUBLIC_DOMAIN): ["CC0 1.0 Universal"],
    **{
        (f"CC-{code}-4.0", category): [
            f"CC {code} 4.0",
            f"a Creative Commons {terms} 4.0 International License",
        ]
        for code, terms, category in (
            ("BY", "Attribution", PERMISSIVE),
            ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
            ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
            ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
        )
    },
}

# Grant clauses and standard file headers, taken from the official license texts.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, category, f"{verb} under {name}")
        for (spdx_id, category), names in _LICENSE_NAMES.items()
        for name in names
        for verb in ("Licensed", "Released")
    ),
    *(
        LicenseTemplate(
            spdx_id, category, f"SPDX-License-Identifier: {spdx_id}", min_dice=1.0
        )
        for spdx_id, category in (*_LICENSE_NAMES, ("Unlicense", PUBLIC_DOMAIN))
    ),
    LicenseTemplate("MIT", PERMISSIVE, _MIT),
    LicenseTemplate("ISC", PERMISSIVE, _ISC),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_2),
    LicenseTemplate("BSD-3-Clause", PERMISSIVE, _BSD_3),
    LicenseTemplate("Apache-2.0", PERMISSIVE, _APACHE),
    LicenseTemplate("MPL-2.0", COPYLEFT, _MOZILLA),
    LicenseTemplate("GPL-2.0", COPYLEFT, _GNU.format("General", "2")),
    LicenseTemplate("GPL-3.0", COPYLEFT, _GNU.format("General", "3")),
    LicenseTemplate("LGPL-2.1", COPYLEFT, _GNU.format("Lesser General", "2.1")),
    LicenseTemplate("LGPL-3.0", COPYLEFT, _GNU.format("Lesser General", "3")),
    LicenseTemplate("AGPL-3.0", COPYLEFT, _GNU.format("Affero General", "3")),
    LicenseTemplate("Unlicense", PUBLIC_DOMAIN, _UNLICENSE),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", PROPRIETARY, "All rights reserved"
    ),
)
