"""Templates for common licence texts and notices, written in SPDX licence list markup.

The wording is taken from the public licences. Matching ignores case and punctuation.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text pattern for the licence ``label``. ``kind`` is a bare ``mention``, a short ``notice`` or a full ``text``.

    In ``markup``, ``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text and can be nested.
    ``<<var;name="...";match="...">>`` is a placeholder that matches one of the pipe-separated phrases in ``match``,
    or otherwise arbitrary words (at least one if ``match`` is ``.+``). All other text is required.
    """

    label: str
    kind: str
    markup: str


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(phrases: str) -> str:
    return f'<<var;name="wording";match="{phrases}">>'


_COPYRIGHT_HOLDER = '<<var;name="copyrightHolder";match=".+">>'
_BULLET = _optional(_one_of("1|2|3|a|b|c|i|ii|iii"))
_LICENSE = _one_of("license|licence")
_LICENSED_UNDER = f"""{_one_of("licensed|licenced|released|distributed|published|available")} under
    {_optional("the terms of")} {_optional(_one_of("the|a"))}"""


def _version_markup(version: str) -> str:
    return _one_of(f"version {version}|v{version}|v {version}|{version}")


def _gnu_grant_markup(name: str) -> str:
    return f"""is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public
        {_LICENSE} as published by the Free Software Foundation"""


def _bsd_markup(endorsement_clause: str) -> str:
    return f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:
        {_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and
        the following disclaimer.
        {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions
        and the following disclaimer in the documentation and/or other materials provided with the distribution.
        {endorsement_clause}
        THIS SOFTWARE IS PROVIDED {_optional(f"BY {_COPYRIGHT_HOLDER}")} "AS IS" AND ANY {_one_of("express|expressed")} OR
        IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
        A PARTICULAR PURPOSE ARE DISCLAIMED."""


def _creative_commons_template(short_name: str, full_name: str) -> Template:
    name = _one_of(
        f"CC {short_name}|Creative Commons {short_name}|Creative Commons {full_name}"
    )
    return Template(
        f"cc-{short_name}",
        "notice",
        f"{name} {_one_of('1.0|2.0|2.5|3.0|4.0|license|licence')}",
    )


MENTIONS = (
    Template("mit", "mention", "MIT License"),
    Template("apache", "mention", "Apache License"),
    Template("gpl", "mention", "General Public License"),
)

NOTICES = (
    Template("mit", "notice", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    Template(
        "apache-2.0",
        "notice",
        f"{_LICENSED_UNDER} Apache {_optional('Software')} {_LICENSE}, {_version_markup('2.0')}",
    ),
    Template(
        "gpl-2.0",
        "notice",
        f"{_LICENSED_UNDER} GNU General Public {_LICENSE} {_optional('(GPL)')}, {_version_markup('2')}",
    ),
    Template(
        "gpl-2.0",
        "notice",
        f"{_gnu_grant_markup('General')}; {_optional('either')} version 2",
    ),
    Template(
        "gpl-3.0",
        "notice",
        f"{_LICENSED_UNDER} GNU General Public {_LICENSE} {_optional('(GPL)')}, {_version_markup('3')}",
    ),
    Template(
        "gpl-3.0",
        "notice",
        f"{_gnu_grant_markup('General')}, {_optional('either')} version 3",
    ),
    Template(
        "lgpl", "notice", _gnu_grant_markup(f"{_one_of('Lesser|Library')} General")
    ),
    Template("agpl", "notice", _gnu_grant_markup("Affero General")),
    Template(
        "mpl-2.0",
        "notice",
        f"subject to the terms of the Mozilla Public {_LICENSE}, {_version_markup('2.0')}",
    ),
    _creative_commons_template("by", "Attribution"),
    _creative_commons_template("by-sa", "Attribution-ShareAlike"),
    _creative_commons_template("by-nd", "Attribution-NoDerivatives"),
    _creative_commons_template("by-nc", "Attribution-NonCommercial"),
    _creative_commons_template("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    _creative_commons_template("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    Template("cc0", "notice", f"CC0 {_one_of('1.0|license|licence|public domain')}"),
    Template("all-rights-reserved", "notice", "All rights reserved."),
)

TEXTS = (
    Template(
        "mit",
        "text",
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files {_optional('(the "Software")')}, to deal in the Software without restriction,
        including {_optional("without limitation")} the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to
        do so, subject to the following conditions:
        The above copyright notice and this permission notice {_optional("(including the next paragraph)")} shall be
        included in all copies or substantial portions of the Software.
        <<beginOptional>>THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        {_one_of("noninfringement|non-infringement")}. IN NO EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES
        OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
        CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.<<endOptional>>""",
    ),
    Template(
        "isc",
        "text",
        f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear
        in all copies.""",
    ),
    Template("bsd-2-clause", "text", _bsd_markup("")),
    Template(
        "bsd-3-clause",
        "text",
        _bsd_markup(
            f"""{_BULLET} Neither the name of {_COPYRIGHT_HOLDER} nor the names of {_optional("its")} contributors may be used
            to endorse or promote products derived from this software without specific prior written permission."""
        ),
    ),
    Template(
        "unlicense",
        "text",
        """This is free and unencumbered software released into the public domain.
        Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

TEMPLATES = MENTIONS + NOTICES + TEXTS
