"""Default templates for the licence scanner: names, standard notices and short texts of public licences."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies a licence. Names are reported at every occurrence, even inside a notice."""

    label: str
    text: str
    is_name: bool = False


NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License", is_name=True),
    LicenseTemplate("apache", "Apache License", is_name=True),
    LicenseTemplate("gpl", "General Public License", is_name=True),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
for the specific language governing permissions and limitations under the License."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published
by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""

_GNU_NAMES = {
    "gpl": "General Public License",
    "lgpl": "Lesser General Public License",
    "agpl": "Affero General Public License",
}

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

# Creative Commons licence abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "CC BY": "Attribution",
    "CC BY-SA": "Attribution-ShareAlike",
    "CC BY-ND": "Attribution-NoDerivatives",
    "CC BY-NC": "Attribution-NonCommercial",
    "CC BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Licence families whose SPDX identifiers begin with their label.
_SPDX_FAMILIES = (
    "agpl",
    "apache",
    "bsd",
    "gpl",
    "isc",
    "lgpl",
    "mit",
    "mpl",
    "unlicense",
)

NOTICE_TEMPLATES = (
    LicenseTemplate("mit", _MIT),
    LicenseTemplate("apache", _APACHE),
    *(LicenseTemplate(label, _GNU.format(name)) for label, name in _GNU_NAMES.items()),
    LicenseTemplate("bsd", _BSD),
    LicenseTemplate("isc", _ISC),
    LicenseTemplate("mpl", _MPL),
    LicenseTemplate("unlicense", _UNLICENSE),
    *(
        LicenseTemplate(short_name.lower().replace(" ", "-"), f"{name} {version}")
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for name in (short_name, f"Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ),
    LicenseTemplate("cc0", "CC0 1.0"),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {label}")
        for label in _SPDX_FAMILIES
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
