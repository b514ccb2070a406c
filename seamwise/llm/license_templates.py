"""Templates for common licence texts and notices, written in `license_markup` syntax."""

from typing import NamedTuple

# Confidence that a matching document is under the licence, keyed by template form.
CONFIDENCE = {"phrase": 0.6, "notice": 0.9, "full_text": 1.0}


class LicenseTemplate(NamedTuple):
    label: str
    form: str
    markup: str


def _one_of(*choices: str) -> str:
    return f'<<var;match="{"|".join(choices)}">>'


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


_LICENSE = _one_of("license", "licence")
_UNDER = f"{_one_of('licensed', 'licenced', 'released', 'distributed', 'available', 'published')} under"
_UNDER_THE = (
    f"{_UNDER} {_optional('the terms of')} {_optional(_one_of('the', 'a', 'an'))}"
)
_COPYRIGHT_HOLDER = '<<var;name="holder";words="1-12">>'


def _version(number: int) -> str:
    return f"{_one_of(f'version {number}', f'v{number}', f'v {number}', str(number))} {_optional('.0')}"


def _gnu_notice(name: str, short_name: str, version: int) -> str:
    title = _one_of(f"{name} license", f"{name} licence", short_name)
    publisher = _optional("as published by the Free Software Foundation")
    return f"under {_optional('the terms of')} the GNU {title} {publisher} {_optional('either')} {_version(version)}"


def _creative_commons_notice(short_terms: str, long_terms: str) -> str:
    title = _one_of(
        f"CC BY {short_terms}", f"Creative Commons Attribution {long_terms}"
    )
    return f"{_UNDER_THE} {title} {_one_of('4 0', '3 0', '2 5', '2 0', 'license', 'licence')}"


_MIT_TEXT = f"""
    {_optional("MIT License")} {_optional(f"Copyright {_COPYRIGHT_HOLDER}")}
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice {_optional("(including the next paragraph)")} shall be
    included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND"""

_ISC_TEXT = f"""
    Permission to use, copy, modify, {_one_of("and or", "and")} distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
    copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_COPYRIGHT_HOLDER} {_one_of("disclaims", "disclaim")} ALL WARRANTIES"""

_BULLET = '<<var;name="bullet";words="0-1">>'
_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NO_ENDORSEMENT = f"""
    {_BULLET} Neither the name of {_COPYRIGHT_HOLDER} nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = f' THIS SOFTWARE IS PROVIDED BY {_COPYRIGHT_HOLDER} "AS IS"'

_UNLICENSE_TEXT = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
    use, compile, sell, or distribute this software"""

_PHRASES = {
    "mit": "under the MIT license",
    "apache-2": "Apache License, Version 2",
    "cc-by-nc": "CC BY-NC",
}

_NOTICES = {
    "mit": f"{_UNDER_THE} MIT {_LICENSE}",
    "apache-2": f"{_UNDER_THE} Apache {_optional('Software')} {_optional(_LICENSE)} {_version(2)}",
    "mpl-2": f"{_one_of('subject to the terms of', 'under')} the Mozilla Public {_LICENSE} {_version(2)}",
    "gpl-2": _gnu_notice("General Public", "GPL", 2),
    "gpl-3": _gnu_notice("General Public", "GPL", 3),
    "lgpl-3": _gnu_notice("Lesser General Public", "LGPL", 3),
    "agpl-3": _gnu_notice("Affero General Public", "AGPL", 3),
    "cc-by": _creative_commons_notice("", ""),
    "cc-by-sa": _creative_commons_notice("SA", "ShareAlike"),
    "cc-by-nd": _creative_commons_notice("ND", "NoDerivatives"),
    "cc-by-nc": _creative_commons_notice("NC", "NonCommercial"),
    "cc-by-nc-sa": _creative_commons_notice("NC-SA", "NonCommercial-ShareAlike"),
    "cc-by-nc-nd": _creative_commons_notice("NC-ND", "NonCommercial-NoDerivatives"),
    "cc0": f"{_UNDER_THE} {_optional('Creative Commons')} CC0",
    "all-rights-reserved": f"{_optional(f'Copyright {_COPYRIGHT_HOLDER}')} All rights reserved",
}

_FULL_TEXTS = {
    "mit": _MIT_TEXT,
    "isc": _ISC_TEXT,
    "bsd-2-clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "bsd-3-clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "unlicense": _UNLICENSE_TEXT,
}

TEMPLATES = tuple(
    LicenseTemplate(label, form, markup)
    for form, markups in (
        ("phrase", _PHRASES),
        ("notice", _NOTICES),
        ("full_text", _FULL_TEXTS),
    )
    for label, markup in markups.items()
)
