"""Built-in reference data for license scanning: full texts of short licenses and common one-line notices."""

from collections.abc import Iterator

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
# Ordered from least to most restrictive.
CATEGORIES = (PERMISSIVE, COPYLEFT, RESTRICTED)

_ALL_RIGHTS_RESERVED = "All rights reserved."

# Official license texts, without titles or copyright lines.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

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

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

FULL_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_HEADER,
}

# Maps each SPDX identifier to its category, followed by the aliases that a notice may use.
_LICENSES = {
    "MIT": (PERMISSIVE, "MIT License"),
    "ISC": (PERMISSIVE, "ISC License"),
    "0BSD": (PERMISSIVE, "BSD Zero Clause License"),
    "BSD-2-Clause": (PERMISSIVE, "BSD 2-Clause License"),
    "BSD-3-Clause": (PERMISSIVE, "BSD 3-Clause License"),
    "Apache-2.0": (PERMISSIVE, "Apache License, Version 2.0", "Apache License 2.0"),
    "Unlicense": (PERMISSIVE,),
    "CC0-1.0": (PERMISSIVE, "CC0", "CC0 1.0 Universal"),
    "CC-BY-4.0": (PERMISSIVE, "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": (
        COPYLEFT,
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "MPL-2.0": (
        COPYLEFT,
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
    ),
    "GPL-2.0": (
        COPYLEFT,
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ),
    "GPL-3.0": (
        COPYLEFT,
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ),
    "LGPL-3.0": (COPYLEFT, "GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0": (COPYLEFT, "GNU Affero General Public License, version 3", "AGPLv3"),
    "CC-BY-NC-4.0": (
        RESTRICTED,
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        RESTRICTED,
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        RESTRICTED,
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
}

# A notice consists of one of these prefixes, an optional article and a license name.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "License:",
    "SPDX-License-Identifier:",
)


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield a (license, category, text) tuple for every known notice and full-text variant."""
    yield "All-Rights-Reserved", RESTRICTED, _ALL_RIGHTS_RESERVED
    for spdx_id, (category, *aliases) in _LICENSES.items():
        # Only Creative Commons notices use "a". Allowing it elsewhere would make "a GPL" collide with "AGPL".
        articles = ("", "the", "a") if spdx_id.startswith("CC") else ("", "the")
        for name in (spdx_id, *aliases):
            notices = (
                f"{prefix} {article} {name}"
                for prefix in _NOTICE_PREFIXES
                for article in articles
            )
            yield from ((spdx_id, category, notice) for notice in notices)
        if spdx_id in FULL_TEXTS:
            for title in (
                "",
                aliases[0],
                f"The {aliases[0]}",
                f"The {aliases[0]} ({spdx_id})",
            ):
                for rights_notice in ("", _ALL_RIGHTS_RESERVED):
                    yield spdx_id, category, "\n".join(
                        [title, rights_notice, FULL_TEXTS[spdx_id]]
                    )
