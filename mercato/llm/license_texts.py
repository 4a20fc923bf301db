"""Texts of common licences and the notices that refer to them, by SPDX identifier."""

import re
from pathlib import Path

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

LICENSES = [
    ("MIT", f"MIT License\n\n{_MIT_GRANT}"),
    ("MIT", _MIT_GRANT),
    ("ISC", f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

{_ISC_WARRANTY}"""),
    ("0BSD", f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.

{_ISC_WARRANTY}"""),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS}\n\n{_BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_WARRANTY}"),
]
#: The numbers of the conditions are often replaced by marks.
LICENSES += [(name, re.sub(r"(?m)^\d\. ", "", text)) for name, text in LICENSES if name.startswith("BSD")]

#: What notices call a licence, by identifier.
NAMES = {
    "MIT": ["MIT", "MIT License", "MIT License (MIT)", "Expat License"],
    "ISC": ["ISC License"],
    "0BSD": ["0BSD License", "Zero-Clause BSD License", "BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause License",
                     'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License",
                     "Revised BSD License", "BSD-3-Clause License", 'BSD 3-Clause "New" or "Revised" License'],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0",
                   "Apache-2.0 License", "Apache License, Version 2.0 (the License)"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0",
                "MPL 2.0", "MPL-2.0 License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
}
for _prefix, _name, _versions in (
        ("GPL", "General Public License", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
        ("LGPL", "Library General Public License", ("2.0",)), ("AGPL", "Affero General Public License", ("3.0",)),
        ("GFDL", "Free Documentation License", ("1.2", "1.3"))):
    for _version in _versions:
        _numbers = {_version, _version.removesuffix(".0")}
        _exact = [f"{name}{mark}{number}" for number in sorted(_numbers) for name in (f"GNU {_name}", f"GNU {_prefix}", _prefix)
                  for mark in (" ", ", version ", " v")]
        NAMES[f"{_prefix}-{_version}-only"] = [*_exact, *(f"{name} only" for name in _exact)]
        NAMES[f"{_prefix}-{_version}-or-later"] = [f"{name}{end}" for name in _exact for end in (
            " or later", " or any later version", " or (at your option) any later version")]
for _short, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    _exact = [f"CC {_short} 4.0", f"Creative Commons {_long} 4.0", f"Creative Commons {_long} 4.0 International"]
    NAMES[f"CC-{_short}-4.0"] = [*_exact, *(f"{name} License" for name in _exact)]

#: How notices begin in canonical form, before the name of the licence.
NOTICE = ("^(thisis|(this|the)(work|software|project|program|library|package|code|sourcecode|file|document|text|article|content)is)?"
          "(made)?(licensed|released|distributed|available|published|provided)under(thetermsof)?(the|an?(?=gnu|creative|mit|apache|bsd))?")


def notices() -> list[tuple[str, str]]:
    """``license_id`` and a notice for every name and identifier."""
    named = [(key, f"Licensed under {name}") for key, names in NAMES.items() for name in names]
    return named + [(key, f"SPDX-License-Identifier: {key}") for key in NAMES]


def full_texts() -> list[tuple[str, str]]:
    """The licences in the folder ``licenses``, with and without the advice that follows their terms."""
    found = []
    for path in sorted((Path(__file__).parent / "licenses").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        found.append((path.stem, text))
        for end in ("END OF TERMS AND CONDITIONS", "ADDENDUM: How to use"):
            before, mark, _ = text.partition(end)
            if mark:
                found += [(path.stem, before), (path.stem, before + mark)]
    return found


#: Canonical first lines that only name the licence whose text follows.
TITLE = (r"^\n*(the)?(mit|expat|isc|0bsd|bsdzeroclause|zeroclausebsd|((new|modified|revised|simplified)bsd)|"
         r"(bsd[23]clause(simplified|neworrevised|new|revised)?)|([23]clausebsd)|bsd)license(mit|isc|isc?l|[23]clause)?\n+")
#: Canonical sentence of the BSD licences that may name the holder.
ENDORSEMENT = "neitherthenameof.{1,100}?northenamesof(its|their|other)contributors"

#: Spellings that mean the same in a licence, without spaces, each with the one that digests use.
EQUIVALENT_WORDS = [
    ("acknowledgement", "acknowledgment"),
    ("analogue", "analog"),
    ("authorised", "authorized"),
    ("cancelled", "canceled"),
    ("copyrightowner", "copyrightholder"),
    ("favour", "favor"),
    ("fulfill", "fulfil"),
    ("initialise", "initialize"),
    ("licence", "license"),
    ("organisation", "organization"),
    ("recognise", "recognize"),
    ("utilisation", "utilization"),
    ("whilst", "while"),
]
