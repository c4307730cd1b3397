"""Text templates for common public licences, their standard file headers and short licence notices."""

from typing import NamedTuple

PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenceTemplate(NamedTuple):
    """One text variant of a licence. ``licence`` is its SPDX identifier and ``family`` is its permission category."""

    licence: str
    family: str
    text: str


_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
"""
_MIT_TERMS = """
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_THIRD_CONDITION = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
"""
_APACHE_DISCLAIMER = """
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_GNU_DISCLAIMER = """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have
received a copy of the {name} along with this program.
"""
_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# SPDX identifier, name and version of the GNU licences.
_GNU_LICENCES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Code, name and family of the Creative Commons licences.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)

# A one-line notice is one of these prefixes followed by a licence name.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
_LICENCE_NAMES = (
    ("MIT", PERMISSIVE, "the MIT License"),
    ("ISC", PERMISSIVE, "the ISC License"),
    ("BSD-2-Clause", PERMISSIVE, "the BSD 2-Clause License"),
    ("BSD-3-Clause", PERMISSIVE, "the BSD 3-Clause License"),
    ("Apache-2.0", PERMISSIVE, "the Apache License, Version 2.0"),
    ("MPL-2.0", COPYLEFT, "the Mozilla Public License, Version 2.0"),
    *(
        (licence, COPYLEFT, f"the {name}, version {version}")
        for licence, name, version in _GNU_LICENCES
    ),
    ("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0 Universal"),
    *(
        (f"CC-{code}-4.0", family, f"CC {code} 4.0")
        for code, _, family in _CREATIVE_COMMONS
    ),
    *(
        (
            f"CC-{code}-4.0",
            family,
            f"a Creative Commons {name} 4.0 International License",
        )
        for code, name, family in _CREATIVE_COMMONS
    ),
)

TEMPLATES = (
    LicenceTemplate("MIT", PERMISSIVE, _MIT_GRANT),
    LicenceTemplate("MIT", PERMISSIVE, _MIT_GRANT + _MIT_TERMS),
    LicenceTemplate("ISC", PERMISSIVE, _ISC_GRANT),
    LicenceTemplate("ISC", PERMISSIVE, _ISC_GRANT + _ISC_DISCLAIMER),
    LicenceTemplate("BSD-2-Clause", PERMISSIVE, _BSD_CONDITIONS + _BSD_DISCLAIMER),
    LicenceTemplate(
        "BSD-3-Clause",
        PERMISSIVE,
        _BSD_CONDITIONS + _BSD_THIRD_CONDITION + _BSD_DISCLAIMER,
    ),
    LicenceTemplate("BSD-3-Clause", PERMISSIVE, _BSD_THIRD_CONDITION),
    LicenceTemplate("Apache-2.0", PERMISSIVE, _APACHE_NOTICE),
    LicenceTemplate("Apache-2.0", PERMISSIVE, _APACHE_NOTICE + _APACHE_DISCLAIMER),
    LicenceTemplate("MPL-2.0", COPYLEFT, _MOZILLA_NOTICE),
    *(
        LicenceTemplate(licence, COPYLEFT, header.format(name=name, version=version))
        for licence, name, version in _GNU_LICENCES
        for header in (_GNU_NOTICE, _GNU_NOTICE + _GNU_DISCLAIMER)
    ),
    LicenceTemplate(
        "Unlicense",
        PUBLIC_DOMAIN,
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenceTemplate(
        "LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved."
    ),
    *(
        LicenceTemplate(licence, family, f"{prefix} {name}")
        for licence, family, name in _LICENCE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
)
