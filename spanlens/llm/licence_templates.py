"""Templates for the standard text of common licences and the one-line notices that refer to them."""

import re
from importlib.resources import files
from itertools import starmap
from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """One text variant of a ``licence``.

    Licence texts are very similar, so a passage matches only if it contains all the ``key_terms``, such as the version,
    and none of the ``veto_terms`` that indicate a related licence.
    """

    licence: str
    text: str
    key_terms: str = ""
    veto_terms: str = ""


# The identifier assigned to a bare "All rights reserved" notice.
PROPRIETARY = "LicenseRef-Proprietary"

# Maps a licence to the base licence whose text it includes, and which then does not apply separately.
BASE_LICENCES = {"AGPL-3.0": "GPL-3.0", "LGPL-3.0": "GPL-3.0"}

# Terms that distinguish the members of a licence family, keyed by a substring of their identifiers.
_FAMILY_QUALIFIERS = {
    "BSD": "endorse advertising",
    "CC-BY": "nc nd sa noncommercial commercial noderivatives noderivs derivatives sharealike alike",
    "GPL": "lesser library affero",
}

# Common phrasings of a licence notice.
_NOTICE_FORMATS = (
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
    "This source code is licensed under the {} found in the LICENSE file",
)

# SPDX identifier, common name, and the key terms that distinguish it from related licences.
_LICENCE_NAMES = (
    ("AGPL-3.0", "GNU Affero General Public License, version 3", "affero"),
    ("Apache-2.0", "Apache License, Version 2.0", "apache 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License", "bsd 2"),
    ("BSD-3-Clause", "BSD 3-Clause License", "bsd 3"),
    ("BSL-1.0", "Boost Software License, Version 1.0", "boost 1.0"),
    ("BUSL-1.1", "Business Source License 1.1", "business source 1.1"),
    ("CC-BY-4.0", "CC BY 4.0", "cc by 4.0"),
    (
        "CC-BY-4.0",
        "Creative Commons Attribution 4.0 International License",
        "attribution 4.0",
    ),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0", "cc nc 4.0"),
    (
        "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "noncommercial 4.0",
    ),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0", "cc nc nd 4.0"),
    (
        "CC-BY-NC-ND-4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "noncommercial noderivatives 4.0",
    ),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0", "cc nc sa 4.0"),
    (
        "CC-BY-NC-SA-4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "noncommercial sharealike 4.0",
    ),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0", "cc nd 4.0"),
    (
        "CC-BY-ND-4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "noderivatives 4.0",
    ),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0", "cc sa 4.0"),
    (
        "CC-BY-SA-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "sharealike 4.0",
    ),
    ("CC0-1.0", "CC0 1.0 Universal", "cc 0 1.0"),
    ("EPL-1.0", "Eclipse Public License 1.0", "eclipse 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0", "eclipse 2.0"),
    ("GPL-2.0", "GNU General Public License, version 2", "gnu 2"),
    ("GPL-3.0", "GNU General Public License, version 3", "gnu 3"),
    ("ISC", "ISC License", "isc"),
    ("LGPL-2.0", "GNU Library General Public License, version 2", "library 2"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1", "lesser 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3", "lesser 3"),
    ("MIT", "MIT License", "mit"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0", "mozilla 2.0"),
)

# Title lines of the long licences.
_LICENCE_TITLES = (
    (
        "AGPL-3.0",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "affero",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004", "apache 2.0"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal", "cc 0 universal"),
    (
        "GFDL-1.2",
        "GNU Free Documentation License Version 1.2, November 2002",
        "documentation 1.2",
    ),
    (
        "GFDL-1.3",
        "GNU Free Documentation License Version 1.3, 3 November 2008",
        "documentation 1.3",
    ),
    (
        "GPL-1.0",
        "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
        "general 1 1989",
    ),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", "general 2"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "general 3"),
    (
        "LGPL-2.0",
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
        "library 2",
    ),
    (
        "LGPL-2.1",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        "lesser 2.1",
    ),
    (
        "LGPL-3.0",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "lesser 3",
    ),
    ("MPL-1.1", "MOZILLA PUBLIC LICENSE Version 1.1", "mozilla 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0", "mozilla 2.0"),
    ("PSF-2.0", "PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2", "python foundation 2"),
)

# Licences whose full texts are stored in this directory, with their key terms. Old versions are included so that they
# are not misclassified as newer ones.
_LICENCE_TEXTS_DIR = files("spanlens.llm") / "licence_texts"
_FULL_TEXTS = (
    ("Apache-2.0", "apache 2.0"),
    ("GPL-1.0", "gnu general"),
    ("GPL-2.0", "gnu general"),
    ("GPL-3.0", "gnu general"),
    ("LGPL-2.0", "gnu library"),
    ("LGPL-2.1", "gnu lesser"),
    ("LGPL-3.0", "gnu lesser"),
    ("MPL-1.1", "mozilla 1.1"),
    ("MPL-2.0", "mozilla 2.0"),
)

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

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details.
You should have received a copy of the GNU {kind} Public License along with this program."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{endorsement}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ENDORSEMENT_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_ADVERTISING_CLAUSE = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# MIT and ISC without the attribution requirement.
_MIT_0 = re.sub(r", subject to the following conditions:[^.]+", "", _MIT)
_BSD_0 = re.sub(r", provided that [^.]+", "", _ISC)

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:
The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you
use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
This notice may not be removed or altered from any source distribution."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_BASE_TEMPLATES = (
    LicenceTemplate("0BSD", _BSD_0, "fee disclaims", "notice"),
    LicenceTemplate(
        "AGPL-3.0", _GNU.format(kind="Affero General", version="3"), "affero"
    ),
    LicenceTemplate("Apache-2.0", _APACHE, "apache 2.0"),
    LicenceTemplate("BSD-2-Clause", _BSD.format(endorsement=""), "redistributions"),
    LicenceTemplate(
        "BSD-3-Clause",
        _BSD.format(endorsement=_ENDORSEMENT_CLAUSE),
        "redistributions endorse",
    ),
    LicenceTemplate(
        "BSD-4-Clause",
        _BSD.format(endorsement=f"{_ADVERTISING_CLAUSE}\n{_ENDORSEMENT_CLAUSE}"),
        "redistributions advertising",
    ),
    LicenceTemplate("GPL-2.0", _GNU.format(kind="General", version="2"), "gnu 2"),
    LicenceTemplate("GPL-3.0", _GNU.format(kind="General", version="3"), "gnu 3"),
    LicenceTemplate("ISC", _ISC, "fee"),
    LicenceTemplate(
        "LGPL-2.0", _GNU.format(kind="Library General", version="2"), "library 2"
    ),
    LicenceTemplate(
        "LGPL-2.0", _GNU.format(kind="Lesser General", version="2"), "lesser 2"
    ),
    LicenceTemplate(
        "LGPL-2.1", _GNU.format(kind="Lesser General", version="2.1"), "lesser 2.1"
    ),
    LicenceTemplate(
        "LGPL-3.0", _GNU.format(kind="Lesser General", version="3"), "lesser 3"
    ),
    LicenceTemplate(PROPRIETARY, "All rights reserved.", "rights reserved"),
    LicenceTemplate("MIT", _MIT, "sublicense"),
    LicenceTemplate("MIT-0", _MIT_0, "sublicense noninfringement", "conditions notice"),
    LicenceTemplate("MPL-2.0", _MOZILLA, "mozilla 2.0"),
    LicenceTemplate("Zlib", _ZLIB, "misrepresented altered"),
    *starmap(LicenceTemplate, _LICENCE_TITLES),
    *(
        LicenceTemplate(licence, notice.format(name), terms)
        for licence, name, terms in _LICENCE_NAMES
        for notice in _NOTICE_FORMATS
    ),
)


def _with_excluded_terms(template: LicenceTemplate) -> LicenceTemplate:
    """Extend the template's ``veto_terms`` with the qualifiers of its licence family that its text does not contain."""
    qualifiers = " ".join(
        terms
        for family, terms in _FAMILY_QUALIFIERS.items()
        if family in template.licence
    ).split()
    tokens = re.findall(r"\w+", template.text.lower())
    return template._replace(
        veto_terms=" ".join(
            [template.veto_terms, *(term for term in qualifiers if term not in tokens)]
        )
    )


# Full texts mention related licences, in ways that vary between editions, so they have no excluded terms.
TEMPLATES = (
    *map(_with_excluded_terms, _BASE_TEMPLATES),
    *(
        LicenceTemplate(
            licence, (_LICENCE_TEXTS_DIR / f"{licence}.txt").read_text("utf-8"), terms
        )
        for licence, terms in _FULL_TEXTS
    ),
)
