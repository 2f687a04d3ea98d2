"""Templates for common public licenses: standard texts, notices and short references."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text and its SPDX identifier. A license may have multiple templates."""

    license: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS
IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version. This program is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE."""

# The short name, full name and versions of each GNU license.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)

# The Creative Commons terms, and the licenses that combine them.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def get_common_templates() -> list[LicenseTemplate]:
    """Return templates for the most common licenses in source code and on the web."""
    templates = [
        LicenseTemplate("MIT", _MIT),
        LicenseTemplate("MIT", "under the MIT License"),
        LicenseTemplate("ISC", _ISC),
        LicenseTemplate("ISC", "under the ISC License"),
        LicenseTemplate("BSD-2-Clause", _BSD.format(third_clause="")),
        LicenseTemplate("BSD-2-Clause", "BSD 2-Clause License"),
        LicenseTemplate("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
        LicenseTemplate("BSD-3-Clause", "BSD 3-Clause License"),
        LicenseTemplate("Apache-2.0", _APACHE_NOTICE),
        LicenseTemplate("Apache-2.0", "Apache License, Version 2.0"),
        LicenseTemplate("MPL-2.0", _MOZILLA_NOTICE),
        LicenseTemplate("MPL-2.0", "Mozilla Public License, version 2.0"),
        LicenseTemplate("Unlicense", _UNLICENSE),
        LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    ]
    for short_name, name, versions in _GNU_LICENSES:
        for version in versions:
            variants = (
                _GNU_NOTICE.format(name=name, version=version),
                f"{name}, version {version}",
            )
            templates += [
                LicenseTemplate(f"{short_name}-{float(version)}", text)
                for text in variants
            ]
    for code in _CC_LICENSES:
        full_name = "-".join(_CC_TERMS[term] for term in code.split("-"))
        for version in ("3.0", "4.0"):
            variants = f"CC {code} {version}", f"Creative Commons {full_name} {version}"
            templates += [
                LicenseTemplate(f"CC-{code}-{version}", text) for text in variants
            ]
    for name in dict.fromkeys(template.license for template in templates):
        templates.append(LicenseTemplate(name, f"SPDX-License-Identifier: {name}"))
    return [
        *templates,
        LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]
