"""Texts of common licences and the notices that refer to them."""

from __future__ import annotations

import re
from importlib import resources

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

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ZERO_BSD = ISC.replace(
    "granted, provided that the above copyright notice and this permission notice appear in all copies.", "granted."
)

BSD_3 = BSD_2.replace(
    "\n\nTHIS SOFTWARE",
    """

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

THIS SOFTWARE""",
)

# Short texts, and the titles that they usually stand under.
SHORT_TEXTS = {
    "MIT": (MIT, ["MIT License", "MIT License (MIT)", "MIT License (Expat)", "Expat License"]),
    "ISC": (ISC, ["ISC License", "ISC License (ISC)"]),
    "0BSD": (ZERO_BSD, ["BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"]),
    "BSD-2-Clause": (
        BSD_2,
        ["BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD License"],
    ),
    "BSD-3-Clause": (
        BSD_3,
        ["BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "Modified BSD License", "BSD License"],
    ),
}

# Long texts bring their titles along, and lie in this folder as <license_id>.txt.
LONG_TEXTS = "full_texts"

# What texts say in one of several ways: each is replaced by each other one.
WORDINGS = {
    "ISC": [["modify, and/or distribute", "modify, and distribute"]],
    "GPL-2.0": [
        [
            "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
            "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
            "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
            "675 Mass Ave, Cambridge, MA 02139, USA",
        ],
        ["GNU Lesser General", "GNU Library General"],
    ],
    "GPL-3.0": [["gnu.org/licenses/why-not-lgpl.html", "gnu.org/philosophy/why-not-lgpl.html"]],
    # The line is filled in, and then left out of comparisons, or stays as it is.
    "Apache-2.0": [["Copyright [yyyy] [name of copyright owner]", ""]],
} | {
    license_id: [
        ["COPYRIGHT HOLDERS AND CONTRIBUTORS", "REGENTS AND CONTRIBUTORS", "AUTHOR AND CONTRIBUTORS"],
        ["COPYRIGHT HOLDER OR CONTRIBUTORS", "COPYRIGHT HOLDERS OR CONTRIBUTORS", "REGENTS OR CONTRIBUTORS", "AUTHOR OR CONTRIBUTORS"],
    ]
    for license_id in ("BSD-2-Clause", "BSD-3-Clause")
}

NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL version 2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL version 3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL version 3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
}

SUBJECTS = ["", "This work is ", "This file is ", "This document is ", "This software is "]
VERBS = ["Licensed under", "Released under", "Distributed under", "Published under"]


# Standard headers name their licence across line breaks; these words of them tell which one it is.
HEADERS = {
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
} | {
    license_id: [
        f"under the terms of the GNU {kind} Public License as published by the Free Software Foundation, either version {version} of the License",
        f"under the terms of the GNU {kind} Public License as published by the Free Software Foundation, version {version}",
        f"under the terms of the GNU {kind} Public License version {version} as published by the Free Software Foundation",
        f"under the terms of the GNU {kind} Public License, version {version}, as published by the Free Software Foundation",
    ]
    for license_id, kind, version in [
        ("GPL-2.0", "General", 2),
        ("GPL-3.0", "General", 3),
        ("LGPL-3.0", "Lesser General", 3),
        ("AGPL-3.0", "Affero General", 3),
    ]
}


def _short_texts() -> list[tuple[str, str]]:
    """Each text with and without a title and a reservation of rights, and with its conditions numbered or not."""
    return [
        (license_id, f"{start}{title}\n\n{reserved}\n\n{text}")
        for license_id, (numbered, titles) in SHORT_TEXTS.items()
        for text in dict.fromkeys([numbered, re.sub(r"(?m)^\d\. ", "* ", numbered)])
        for start, title in [("", ""), *((start, title) for title in titles for start in ("", "The "))]
        for reserved in ("", "All rights reserved.")
    ]


def _long_texts() -> list[tuple[str, str]]:
    """Each text as published, and without what is not part of its terms."""
    texts = []
    for file in resources.files(__package__).joinpath(LONG_TEXTS).iterdir():
        license_id, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        texts.append((license_id, text))
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        if end:
            texts += [(license_id, terms + end), (license_id, terms)]
        parts = text.split("\n" + "=" * 71 + "\n")
        if len(parts) == 4:
            title, _, terms, _ = parts
            texts += [(license_id, terms), (license_id, title + "\n" + terms)]
        texts.append((license_id, text.removeprefix("Creative Commons Legal Code")))
    return texts


def full_texts() -> list[tuple[str, str]]:
    """(license_id, text) of every licence with a known text, in all of its wordings."""
    texts = _short_texts() + _long_texts()
    for changed, choices in WORDINGS.items():
        for wordings in choices:
            texts += [
                (license_id, text.replace(wordings[0], other))
                for license_id, text in texts
                if license_id == changed and wordings[0] in text
                for other in wordings[1:]
            ]
    return list(dict.fromkeys(texts))


def known_texts() -> list[tuple[str, str]]:
    """(license_id, text) of every full text, and of every notice that one subject, verb and name make."""
    notices = [
        (license_id, f"{subject}{verb} {article}{name}{term}.")
        for license_id, names in NAMES.items()
        for name in names
        for subject in SUBJECTS
        for verb in VERBS
        for article in ("the ", "")
        for term in ("", ' (the "License")')
    ]
    return full_texts() + notices


def headers() -> list[tuple[str, str]]:
    """(license_id, words) of the standard headers."""
    return [(license_id, words) for license_id, versions in HEADERS.items() for words in versions]
