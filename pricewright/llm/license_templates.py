"""Default licence templates: standard texts and one-line notices generated from licence names."""

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# Published texts of short licences, and the standard notices for longer ones.
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability
    and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage."""
_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License,
    or (at your option) any later version."""
LICENSE_TEXTS = {
    "MIT": """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software. The software is provided "as is", without warranty of any kind, express or implied,
    including but not limited to the warranties of merchantability, fitness for a particular
    purpose and noninfringement. In no event shall the authors or copyright holders be liable for
    any claim, damages or other liability, whether in an action of contract, tort or otherwise,
    arising from, out of or in connection with the software or the use or other dealings in the
    software.""",
    "ISC": """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License.""",
    "MPL-2.0": """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "All-Rights-Reserved": "All rights reserved.",
}

# Licence names as they appear in notices, and the phrases that precede them.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache 2.0",
    ],
    "MPL-2.0": [
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "EPL-1.0": ["the Eclipse Public License v1.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0"],
}
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
# Keep these short: a longer phrase would reach the match threshold whichever licence name follows.
_LICENSING_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "terms of",
)


def default_templates() -> list[LicenseTemplate]:
    """Return the default templates, labelled with SPDX identifiers where available."""
    templates = [LicenseTemplate(*item) for item in LICENSE_TEXTS.items()]
    for abbreviation, name, versions in _GNU_LICENSES:
        for version in versions:
            notice = _GNU_NOTICE.format(name=name, version=version)
            templates.append(
                LicenseTemplate(f"{abbreviation}-{float(version)}", notice)
            )
    for spdx_id, names in _iter_license_names():
        notices = [
            f"{phrase} {name}" for phrase in _LICENSING_PHRASES for name in names
        ]
        notices += [f"SPDX-License-Identifier: {spdx_id}", f"License: {spdx_id}"]
        templates += [LicenseTemplate(spdx_id, notice) for notice in notices]
    return templates


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    yield from _LICENSE_NAMES.items()
    for abbreviation, name, versions in _GNU_LICENSES:
        for version in versions:
            names = [f"the {name}, version {version}", f"the {name} v{version}"]
            yield f"{abbreviation}-{float(version)}", [
                *names,
                f"the {abbreviation}v{version}",
            ]
    for terms in _CC_LICENSES:
        current_name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version in _CC_VERSIONS:
            full_name = (
                current_name
                if version == "4.0"
                else current_name.replace("NoDerivatives", "NoDerivs")
            )
            names = [
                f"{article} Creative Commons {full_name} {version}"
                for article in ("a", "the")
            ]
            yield f"CC-{terms}-{version}", [f"CC {terms} {version}", *names]
