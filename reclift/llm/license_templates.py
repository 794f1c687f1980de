"""Wording of common licences and licence notices, in template markup.

Text between ``<<beginOptional>>`` and ``<<endOptional>>`` may be left out, and a
``<<var;name="...";match="...">>`` region may hold other words: ``.{m,n}`` allows m
to n words, and ``a|b c`` one of the wordings listed. Everything else is mandatory.
"""

from __future__ import annotations

#: Names that mention a licence without granting it: phrase -> label.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: The opening that notices share.
GRANT = '<<var;name="grant";match="licensed|released|distributed|available|published">> under ' \
        '<<beginOptional>>the terms of <<endOptional>><<beginOptional>><<var;name="article";match="the|a|an">><<endOptional>>'

#: One-line notices: label -> wording after the opening.
NOTICES = {
    "mit": "MIT <<var;name=\"kind\";match=\"license|licence\">>",
    "apache-2.0": "Apache License, <<beginOptional>>Version<<endOptional>> 2.0",
    "gpl-2.0": "GNU General Public License, <<beginOptional>>Version<<endOptional>> 2",
    "gpl-3.0": "GNU General Public License, <<beginOptional>>Version<<endOptional>> 3",
    "lgpl-2.1": "GNU Lesser General Public License, <<beginOptional>>Version<<endOptional>> 2.1",
    "lgpl-3.0": "GNU Lesser General Public License, <<beginOptional>>Version<<endOptional>> 3",
    "agpl-3.0": "GNU Affero General Public License, <<beginOptional>>Version<<endOptional>> 3",
    "mpl-2.0": "Mozilla Public License, <<beginOptional>>Version<<endOptional>> 2.0",
    "bsl-1.0": "Boost Software License, <<beginOptional>>Version<<endOptional>> 1.0",
}

#: Creative Commons licences: short form, long form and versions.
COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nc": "Attribution-NonCommercial",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

AS_IS = '''<<var;name="product";match=".{1,12}">> PROVIDED <<beginOptional>>BY <<var;name="holder";match=".{1,12}">>
<<endOptional>>"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
<<var;name="liable";match=".{1,15}">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA,
OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.'''

REDISTRIBUTION = '''Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2.<<endOptional>>
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.'''

#: Whole licences and the notices that their authors ask for.
TEXTS = {
    "mit": '''Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice <<beginOptional>>(including the next paragraph) <<endOptional>>shall be
included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var;name="holder";match=".{1,15}">> BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.''',
    "isc": '''Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name="holder";match=".{1,15}">> DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.''',
    "bsd-2-clause": REDISTRIBUTION + " " + AS_IS,
    "bsd-3-clause": REDISTRIBUTION + ''' <<beginOptional>>3.<<endOptional>> Neither the name of
<<var;name="owner";match=".{1,15}">> nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission. ''' + AS_IS,
    "apache-2.0": '''Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at <<var;name="address";match=".{1,12}">> Unless required
by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.''',
    "gpl-2.0-or-later": '''<<var;name="program";match="this program|this software|this library|this file">> is free
software<<beginOptional>>:<<endOptional>> you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later
version.''',
    "gpl-3.0-or-later": '''<<var;name="program";match="this program|this software|this library|this file">> is free
software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the
Free Software Foundation, either version 3 of the License, or (at your option) any later version.''',
    "mpl-2.0": '''This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at''',
    "unlicense": '''This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means.''',
}


def notices() -> list[tuple[str, str]]:
    """Label and wording of every notice and licence text."""
    found = [(label, f"{GRANT} {wording}") for label, wording in NOTICES.items()]
    for kind, name in COMMONS.items():
        for version in COMMONS_VERSIONS:
            label = f"cc-{kind}-{version}"
            found.append((label, f"{GRANT} <<beginOptional>>Creative Commons<<endOptional>> CC {kind} {version}"))
            found.append((label, f"{GRANT} Creative Commons {name} {version}"))
    return found + list(TEXTS.items())
