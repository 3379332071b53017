"""Reference texts of common licences and their notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEMPLATE = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution."""

FULL_TEXTS = {
    "MIT": MIT,
    "ISC": _ISC_TEMPLATE.format(condition=_ISC_CONDITION),
    "0BSD": _ISC_TEMPLATE.format(condition=""),
    "BSD-2-Clause": _BSD_TEMPLATE.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEMPLATE.format(third_clause=_BSD_THIRD_CLAUSE),
    "Zlib": ZLIB,
}

# Signatures of the long licences as published: the prefix, length and SHA-256 of the canonical text. A second entry
# for the same licence omits the appendix on how to apply it.
LONG_LICENCES = (
    (
        "Apache-2.0",
        "apachelicens",
        8273,
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    ),
    (
        "Apache-2.0",
        "apachelicens",
        7428,
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    ),
    (
        "Artistic-1.0-Perl",
        "theartisticl",
        4832,
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    (
        "CC0-1.0",
        "creativecomm",
        5588,
        "c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572",
    ),
    (
        "GFDL-1.2-only",
        "gnufreedocum",
        16242,
        "9b397e9113f0abd5366afd5425d3a2bd37395d0cb87763e970c899927e780552",
    ),
    (
        "GFDL-1.3-only",
        "gnufreedocum",
        18257,
        "db7da6d545ee8eb702ff43c7f37197f09bdd69ba2d8c51c5b89b169414fa91ff",
    ),
    (
        "GPL-1.0-only",
        "gnugeneralpu",
        9679,
        "16e91b3c19b3e9e825d57834c75d5ebcbf7cf0fa05dc2697ef1e904212c0c644",
    ),
    (
        "GPL-1.0-only",
        "gnugeneralpu",
        7755,
        "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b",
    ),
    (
        "GPL-2.0-only",
        "gnugeneralpu",
        14120,
        "7583c68eb560fa9587035565eac8cd71aa855411f4756dc012b9b0c791b5ec68",
    ),
    (
        "GPL-2.0-only",
        "gnugeneralpu",
        11957,
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ),
    (
        "GPL-3.0-only",
        "gnugeneralpu",
        27680,
        "4cbf3512a0b691bd4fb622d518113cf4fd518b613f2ed6d313325ce7b9bffba1",
    ),
    (
        "GPL-3.0-only",
        "gnugeneralpu",
        25685,
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
    ),
    (
        "LGPL-2.0-only",
        "gnulibraryge",
        19897,
        "5428ef1d5d85c5a8ef03377ec089a724ab103ab5d423ae73c67300ef6a93e6af",
    ),
    (
        "LGPL-2.0-only",
        "gnulibraryge",
        18379,
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    ),
    (
        "LGPL-2.1-only",
        "gnulessergen",
        20782,
        "d38a79c70db69398e128c1a15500d58eff24b661688f94307f29c8b6d614d59c",
    ),
    (
        "LGPL-2.1-only",
        "gnulessergen",
        19266,
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    (
        "LGPL-3.0-only",
        "gnulessergen",
        5854,
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    (
        "MPL-1.1",
        "mozillapubli",
        18645,
        "53c8158fd9e5836e06dd3720254f8992253d1b60fdcc6326be976d618adef4f3",
    ),
    (
        "MPL-2.0",
        "mozillapubli",
        11894,
        "e9af5613d12178ca32b91b2ade7529235ddbb410b0f44d3d1f6d47044bf9c363",
    ),
)

# Standard file headers recommended by the long licences.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {title} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

GNU_LICENCES = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
LICENCE_ALIASES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "Unlicense": (),
}

# A one-line notice consists of a prefix built from these parts, a licence name and an optional "License" suffix.
NOTICE_SUBJECTS = (
    "",
    "This work is ",
    "This project is ",
    "This software is ",
    "This file is ",
)
NOTICE_VERBS = ("licensed under ", "released under ", "distributed under ")
NOTICE_ARTICLES = ("", "a ", "the ", "the terms of the ")
NOTICE_LABELS = ("License: ", "SPDX-License-Identifier: ")

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _get_licence_names() -> dict[str, tuple[str, ...]]:
    """Map each SPDX identifier to the licence's aliases."""
    names = dict.fromkeys(FULL_TEXTS, ()) | LICENCE_ALIASES
    for family, title, versions in GNU_LICENCES:
        for version in versions:
            variants = product(
                (f"{title}, version ", f"{title} v", f"{family}v"),
                (version, version.removesuffix(".0")),
            )
            names[f"{family}-{version}-only"] = base_names = (
                f"{family}-{version}",
                *map("".join, variants),
            )
            names[f"{family}-{version}-or-later"] = tuple(
                f"{name} or later" for name in base_names
            )
    for terms, version in product(
        ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"), ("3.0", "4.0")
    ):
        title = f"Creative Commons {'-'.join(map(CREATIVE_COMMONS_TERMS.get, terms.split('-')))} {version}"
        names[f"CC-{terms}-{version}"] = (
            title,
            f"{title} {'International' if version == '4.0' else 'Unported'}",
        )
    return names


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, text)`` pairs for the full licence texts, file headers and one-line notices."""
    for licence, text in FULL_TEXTS.items():
        for title in (
            "",
            f"{licence} License",
            f"The {licence} License",
            f"The {licence} License ({licence})",
        ):
            yield licence, f"{title}\n\n{text}"
    yield "Apache-2.0", APACHE_HEADER
    yield "MPL-2.0", MOZILLA_HEADER
    for family, title, versions in GNU_LICENCES:
        for version, work in product(versions, ("program", "library")):
            header = GNU_HEADER.format(
                work=work, title=title, version=version.removesuffix(".0")
            )
            yield f"{family}-{version}-or-later", header
    prefixes = [
        *map("".join, product(NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_ARTICLES)),
        *NOTICE_LABELS,
    ]
    for licence, names in _get_licence_names().items():
        for notice in product(prefixes, (licence, *names), ("", " License")):
            yield licence, "".join(notice)
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
