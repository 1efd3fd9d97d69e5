"""Templates for common licenses and license notices, as ``(label, template)`` pairs in SPDX-style markup."""

# Phrases that indicate a license or a reservation of rights anywhere in a text.
KEY_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

_UNDER = '<<var;name="verb";match="licensed|released|distributed|published|available">> under'
_THE_TERMS = (
    "<<beginOptional>>the<<beginOptional>>terms of the<<endOptional>><<endOptional>>"
)
_LICENSE = '<<var;name="spelling";match="license|licence">>'
_HOLDER = '<<var;name="holder";words="12">>'
_BULLET = '<<var;name="bullet";words="1">>'

_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
<<var;name="spelling";match="NONINFRINGEMENT|NON-INFRINGEMENT">>. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = f"""
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} <<var;name="verb";match="DISCLAIMS|DISCLAIM">> ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_HOLDER} BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA
OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
{_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_ENDORSEMENT = f"""
{_BULLET} Neither the <<var;name="noun";match="name|names">> of {_HOLDER} nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY <<var;name="spelling";match="EXPRESS|EXPRESSED">> OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA,
OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_APACHE_NOTICE = f"""
{_UNDER} {_THE_TERMS} Apache {_LICENSE}, <<beginOptional>>Version<<endOptional>> 2.0
<<beginOptional>>(the "License"); you may not use this file except in compliance with the License.<<endOptional>>
"""

_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
<<beginOptional>>If a copy of the MPL was not distributed with this file, You can obtain one<<endOptional>>
"""

_GNU_FAMILIES = {
    "gpl": "",
    "lgpl": '<<var;name="family";match="Lesser|Library">>',
    "agpl": "Affero",
}
_GNU_VERSIONS = (
    ("gpl", "2"),
    ("gpl", "3"),
    ("lgpl", "2.1"),
    ("lgpl", "3"),
    ("agpl", "3"),
)
_CREATIVE_COMMONS_TERMS = {
    "nc": "NonCommercial|Non-Commercial",
    "sa": "ShareAlike|Share-Alike",
    "nd": "NoDerivatives|NoDerivs|No-Derivatives",
}
_CREATIVE_COMMONS_VARIANTS = ("sa", "nd", "nc", "nc-sa", "nc-nd")


def _gnu_notice(family: str, version: str) -> tuple[str, str]:
    template = f"""
    <<beginOptional>>{_UNDER} {_THE_TERMS}<<endOptional>> GNU {_GNU_FAMILIES[family]} General Public {_LICENSE}
    <<beginOptional>>as published by the Free Software Foundation,<<endOptional>> <<beginOptional>>either<<endOptional>>
    <<var;name="version";match="version {version}|v{version}">>
    """
    return f"{family}-{float(version)}", template


def _creative_commons_name(variant: str) -> str:
    terms = (
        f'<<var;name="term";match="{_CREATIVE_COMMONS_TERMS[term]}">>'
        for term in variant.split("-")
    )
    return f"Creative Commons Attribution {' '.join(terms)}"


TEMPLATES = (
    ("mit", _MIT),
    ("mit", f"{_UNDER} {_THE_TERMS} MIT {_LICENSE}"),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("apache-2.0", _APACHE_NOTICE),
    ("mpl-2.0", _MOZILLA_NOTICE),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0-1.0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    *(_gnu_notice(family, version) for family, version in _GNU_VERSIONS),
    *(
        (f"cc-by-{variant}", f"CC BY-{variant}")
        for variant in _CREATIVE_COMMONS_VARIANTS
    ),
    *(
        (f"cc-by-{variant}", _creative_commons_name(variant))
        for variant in _CREATIVE_COMMONS_VARIANTS
    ),
)
