"""Known licence texts and standard notices, by SPDX identifier. Long texts are files in ``licenses``."""

from __future__ import annotations

import pkgutil
import re

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_CONDITIONS = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of {owner} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
]
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE {holders} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE {holder} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _bsd_texts() -> list[tuple[str, str]]:
    """The two- and three-clause texts, with numbers or other marks before the conditions, with and without a title."""
    found = []
    for owner, holders, holder in [("the copyright holder", "COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"), ("the University", "REGENTS", "REGENTS")]:
        for clauses, name in ((2, "Simplified"), (3, "New")):
            for mark in ("{}. ", "* "):
                conditions = [mark.format(k) + c.format(owner=owner) for k, c in enumerate(_BSD_CONDITIONS[:clauses], 1)]
                text = "\n\n".join([_BSD_START, *conditions, _BSD_WARRANTY.format(holders=holders, holder=holder)])
                titles = ["", f"BSD {clauses}-Clause License\n\n", f'BSD {clauses}-Clause "{name}" License\n\n']
                found += [(f"BSD-{clauses}-Clause", title + text) for title in titles]
    return found


def _standard_texts() -> list[tuple[str, str]]:
    """The long texts, whole and without the advice on use that follows their terms."""
    found = []
    for name in ("Apache-2.0", "CC0-1.0", "GPL-1.0-only", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-1.1", "MPL-2.0"):
        text = pkgutil.get_data(__package__, f"licenses/{name}.txt").decode()
        terms = re.split(r"(?m)^ *END OF TERMS AND CONDITIONS *$|^(?:Exhibit|EXHIBIT) A", text)[0]
        found += [(name, text), (name, terms), (name, terms + "\nEND OF TERMS AND CONDITIONS")]
    return found


#: (SPDX identifier, text). Titles and copyright lines may differ between copies.
LICENSES = [
    ("MIT", _MIT_GRANT),
    ("MIT", "MIT License\n\n" + _MIT_GRANT),
    ("MIT", "The MIT License (MIT)\n\n" + _MIT_GRANT),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n" + _ISC_WARRANTY),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\n" + _ISC_WARRANTY),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *_bsd_texts(),
    *_standard_texts(),
]

_GNU = "free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; "
#: (SPDX identifier, passage). Notices that run over several lines, such as those at the head of a source file.
PASSAGES = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.'),
    *(
        (f"{name}-{version if '.' in version else version + '.0'}-{scope}", _GNU.format(kind) + words.format(version))
        for name, kind, versions in (("GPL", "General", ("1", "2", "3")), ("LGPL", "Library General", ("2",)), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",)))
        for version in versions
        for scope, words in (("or-later", "either version {} of the License, or (at your option) any later version"), ("only", "version {} of the License"), ("only", "version {}."))
        if words != "version {}." or (name, version) != ("LGPL", "2")  # may go on as "version 2.1"
    ),
    *((f"GPL-{version}.0-only", f"under the terms of the GNU General Public License version {version} as published by the Free Software Foundation") for version in (2, 3)),
    *((name, text) for name, text in [("MIT", _MIT_GRANT), *_bsd_texts()] if text.startswith(("Permission", "Redistribution"))),
]

#: Spellings that count as equal, each with the one it is read as.
SPELLINGS = [
    ("licence", "license"),
    ("copyright owner", "copyright holder"),
    ("organisation", "organization"),
    ("authoris", "authoriz"),
    ("recognis", "recogniz"),
    ("initialis", "initializ"),
    ("favour", "favor"),
    ("behaviour", "behavior"),
    ("acknowledgement", "acknowledgment"),
    ("whilst", "while"),
    ("wilful", "willful"),
    ("non infringement", "noninfringement"),
    ("sub license", "sublicense"),
    ("per cent", "percent"),
]
