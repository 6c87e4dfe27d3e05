"""Published texts of licences, their standard file headers and common one-line notices.

Long licences lie in licence_files/<name>.txt.
"""

from __future__ import annotations

import re
from pathlib import Path

# Spelling variants that mean the same in a licence, and the form kept.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sub license": "sublicense",
    "sub licence": "sublicense",
    "sublicence": "sublicense",
    "non commercial": "noncommercial",
    "authorisation": "authorization",
    "authorised": "authorized",
    "organisation": "organization",
    "merchantibility": "merchantability",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "whilst": "while",
    "wilful": "willful",
}

# First lines that may stand before a licence text.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
}

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_THIRD_CONDITION = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# Licence name to its full text or its usual notices.
KNOWN_TEXTS = {
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
""",
        "SPDX-License-Identifier: ISC",
    ],
    "0BSD": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
""",
    ],
    "BSD-2-Clause": [BSD_CONDITIONS + BSD_DISCLAIMER, "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": [BSD_CONDITIONS + BSD_THIRD_CONDITION + BSD_DISCLAIMER, "SPDX-License-Identifier: BSD-3-Clause"],
    "Zlib": [
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution.
""",
    ],
    "BSL-1.0": [
        """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:

The copyright notices in the Software and this entire statement, including the above license grant, this restriction and the following disclaimer, must be included in all copies of the Software, in whole or in part, and all derivative works of the Software, unless such copies or derivative works are solely in the form of machine-executable object code generated by a source language processor.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
}

# Where the terms of a long licence begin, and what follows them: advice on how to apply it.
TERMS_START = re.compile(r"^[ \t]*(?:TERMS AND CONDITIONS\b|1\. Definitions)", re.M)
TERMS_END = re.compile(r"^[ \t]*(?:(END OF TERMS AND CONDITIONS)|E(?:xhibit|XHIBIT) A -|ADDENDUM: How)", re.M)


def parts_of(text: str) -> tuple[list[str], str]:
    """The forms in which a long licence stands alone, and its terms only."""
    start, end = TERMS_START.search(text), TERMS_END.search(text)
    stop = end.start() if end else len(text)
    terms = text[start.start() if start else 0:stop]
    forms = [text, text[:stop], terms] + ([text[:end.end()]] if end and end[1] else [])
    # Copies differ in the scheme of their links.
    return list(dict.fromkeys(f for form in forms for f in (form, form.replace("https://", "http://")))), terms


# Licence name to passages that show it wherever they stand in a document.
PASSAGES = {name: [text for text in texts if len(text.split()) > 50] for name, texts in KNOWN_TEXTS.items()}
# The conditions are often listed with bullets instead of numbers.
for _name in ("BSD-2-Clause", "BSD-3-Clause", "Zlib"):
    _bulleted = re.sub(r"(?m)^[0-9]\. ", "", KNOWN_TEXTS[_name][0])
    KNOWN_TEXTS[_name].append(_bulleted)
    PASSAGES[_name].append(_bulleted)
for _file in sorted((Path(__file__).parent / "licence_files").glob("*.txt")):
    _forms, _terms = parts_of(_file.read_text(encoding="utf-8"))
    KNOWN_TEXTS.setdefault(_file.stem, []).extend([*_forms, f"SPDX-License-Identifier: {_file.stem}"])
    PASSAGES.setdefault(_file.stem, []).extend({_terms, _terms.replace("https://", "http://")})

PASSAGES["Apache-2.0"].append(
    'under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License')
PASSAGES["MPL-1.1"].append("The contents of this file are subject to the Mozilla Public License Version 1.1")
PASSAGES["MPL-2.0"].append("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0")
PASSAGES["CC-BY-NC-4.0"].append(
    "You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License")
PASSAGES["AGPL-3.0"] = [
    "if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network"]
for _name, _title, _version in [
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"),
    ("LGPL-2.0", "Library General", "2"), ("LGPL-2.0", "Lesser General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
]:
    _licence = f"under the terms of the GNU {_title} Public License"
    PASSAGES[_name] += [
        f"{_licence} as published by the Free Software Foundation, either version {_version} of the License",
        f"{_licence} as published by the Free Software Foundation, version {_version} of the License",
        f"{_licence} version {_version} as published by the Free Software Foundation",
    ]
    KNOWN_TEXTS.setdefault(_name, []).extend([
        *(f"SPDX-License-Identifier: {_name}{ending}" for ending in ("", "-only", "-or-later", "+")),
        *(f"{start} under the GNU {_title} Public License, version {_version}." for start in ("Licensed", "Released", "This work is licensed")),
    ])
