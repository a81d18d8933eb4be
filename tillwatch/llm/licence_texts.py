"""Texts of common public licences and the notices that reference them, keyed by SPDX ID."""

from importlib.resources import files

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_UNLICENSE_LINK = "For more information, please refer to <http://unlicense.org/>"

ALL_RIGHTS_RESERVED = "All rights reserved."

LICENCE_TEXTS = (
    ("0BSD", _ISC.format(condition="")),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", _APACHE_HEADER.split("\n\n")[0]),
    ("BSD-2-Clause", _BSD.format(third_clause="")),
    ("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    ("GPL-2.0", _GPL_HEADER.format(version=2)),
    ("GPL-3.0", _GPL_HEADER.format(version=3)),
    ("ISC", _ISC.format(condition=_ISC_CONDITION)),
    ("LicenseRef-All-Rights-Reserved", ALL_RIGHTS_RESERVED),
    ("MIT", _MIT),
    ("MPL-2.0", _MPL_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("Zlib", _ZLIB),
)

# SPDX ID -> (category, version, names used in licence notices).
LICENCES = {
    "0BSD": ("permissive", "", ("BSD Zero Clause", "Zero-Clause BSD")),
    "AGPL-3.0": ("copyleft", "3.0", ("AGPL", "GNU AGPL", "GNU Affero General Public")),
    "Apache-2.0": ("permissive", "2.0", ("Apache", "Apache Software")),
    "BSD-2-Clause": (
        "permissive",
        "",
        ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    ),
    "BSD-3-Clause": ("permissive", "", ("BSD 3-Clause", "3-Clause BSD", "New BSD")),
    "CC-BY-4.0": ("permissive", "4.0", ("CC BY", "Creative Commons Attribution")),
    "CC-BY-NC-4.0": (
        "restricted",
        "4.0",
        ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    ),
    "CC-BY-NC-ND-4.0": ("restricted", "4.0", ("CC BY-NC-ND",)),
    "CC-BY-NC-SA-4.0": ("restricted", "4.0", ("CC BY-NC-SA",)),
    "CC-BY-ND-4.0": (
        "restricted",
        "4.0",
        ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "4.0",
        ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    ),
    "CC0-1.0": ("permissive", "1.0", ("CC0", "Creative Commons Zero")),
    "GPL-2.0": ("copyleft", "2.0", ("GPL", "GNU GPL", "GNU General Public")),
    "GPL-3.0": ("copyleft", "3.0", ("GPL", "GNU GPL", "GNU General Public")),
    "ISC": ("permissive", "", ("ISC",)),
    "LGPL-2.1": ("copyleft", "2.1", ("LGPL", "GNU LGPL", "GNU Lesser General Public")),
    "LGPL-3.0": ("copyleft", "3.0", ("LGPL", "GNU LGPL", "GNU Lesser General Public")),
    "LicenseRef-All-Rights-Reserved": ("restricted", "", ()),
    "MIT": ("permissive", "", ("MIT", "Expat")),
    "MPL-2.0": ("copyleft", "2.0", ("MPL", "Mozilla Public")),
    "Unlicense": ("permissive", "", ("Unlicense",)),
    "Zlib": ("permissive", "", ("zlib",)),
}

# A notice combines one option from each group, followed by a licence name.
NOTICE_PARTS = (
    ("", "This work is", "This project is", "This software is", "This file is"),
    ("licensed under", "released under", "distributed under", "available under"),
    ("", "a", "the", "the terms of the"),
)


def licence_files() -> list[tuple[str, str]]:
    """Return (SPDX ID, text) for each bundled licence, with and without its optional ending."""
    full_texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in (files(__package__) / "licence_files").iterdir()
        if file.name.endswith(".txt")
    }
    variants = {
        *full_texts.items(),
        # LGPL-3.0 only adds permissions to the GPL, so the GPL text is often appended.
        ("LGPL-3.0", f"{full_texts['LGPL-3.0']}\n{full_texts['GPL-3.0']}"),
        ("Unlicense", f"{full_texts['Unlicense']}\n{_UNLICENSE_LINK}"),
    }
    for licence, text in full_texts.items():
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        variants |= {(licence, terms), (licence, terms + end_marker)}
    return sorted(variants)
