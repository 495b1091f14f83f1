"""Notice and license text templates for common licenses, labelled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license template. A match must contain the ``required`` words, which distinguish it from similar licenses."""

    license: str
    text: str
    required: str = ""


# Opening verbs of one-line notices.
_NOTICE_VERBS = ("Licensed", "Released")
# (SPDX identifier, name used in notices, required words)
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT License"),
    ("ISC", "the ISC License", "ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "General Public 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "General Public 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2 1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("CC0-1.0", "CC0 1.0 Universal", "CC0"),
)
# Creative Commons 4.0 variants as (abbreviation, full name).
_CREATIVE_COMMONS_VARIANTS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of {name} as
published by the Free Software Foundation, either {version} of the License, or (at your option) any later version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."


def standard_templates() -> list[Template]:
    """Return the built-in templates for MIT, ISC, Apache, BSD, Mozilla, GNU, Creative Commons and other licenses."""
    names = list(_LICENSE_NAMES)
    for abbrev, full_name in _CREATIVE_COMMONS_VARIANTS:
        names += [(f"CC-{abbrev}-4.0", f"CC {abbrev} 4.0", f"CC {abbrev} 4")]
        names += [
            (
                f"CC-{abbrev}-4.0",
                f"Creative Commons {full_name} 4.0 International",
                f"Commons {full_name} 4",
            )
        ]
    gnu = [
        (spdx, *name.split(", "), required)
        for spdx, name, required in _LICENSE_NAMES
        if "GNU" in name
    ]
    return [
        *(
            Template(spdx, f"{verb} under {name}", required)
            for spdx, name, required in names
            for verb in _NOTICE_VERBS
        ),
        *(
            Template(spdx, _GNU.format(name=name, version=version), required)
            for spdx, name, version, required in gnu
        ),
        Template("MIT", _MIT, "sublicense"),
        Template("ISC", _ISC, "fee"),
        Template("Apache-2.0", _APACHE, "Apache"),
        Template("BSD-2-Clause", _BSD),
        Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
        Template("MPL-2.0", _MOZILLA, "Mozilla"),
        Template("Unlicense", _UNLICENSE, "unencumbered"),
        Template(
            "LicenseRef-All-Rights-Reserved",
            "All rights reserved",
            "All rights reserved",
        ),
    ]
