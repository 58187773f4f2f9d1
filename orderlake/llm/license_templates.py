"""Text templates for common licenses and their standard notices, by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One form of a license: its ``text``, its standard ``notice`` or a short ``statement``."""

    license_id: str
    form: str
    text: str


# Published license texts and notices.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_3 = f"""{_BSD_2}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_UNLICENSE = """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear in short statements.
_LICENSE_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (key, f"the GNU {name}, version {version}")
        for key, name, version in _GNU_LICENSES
    ),
    *((f"CC-{terms}-4.0", f"CC {terms} 4.0") for terms in _CREATIVE_COMMONS),
    *(
        (f"CC-{terms}-4.0", f"a Creative Commons {name} 4.0 International License")
        for terms, name in _CREATIVE_COMMONS.items()
    ),
)

TEMPLATES = (
    LicenseTemplate("MIT", "text", _MIT),
    LicenseTemplate("ISC", "text", _ISC),
    LicenseTemplate("BSD-2-Clause", "text", _BSD_2),
    LicenseTemplate("BSD-3-Clause", "text", _BSD_3),
    LicenseTemplate("Unlicense", "text", _UNLICENSE),
    LicenseTemplate("Apache-2.0", "notice", _APACHE_NOTICE),
    LicenseTemplate("MPL-2.0", "notice", _MOZILLA_NOTICE),
    *(
        LicenseTemplate(
            f"{key}-or-later", "notice", _GNU_NOTICE.format(name=name, version=version)
        )
        for key, name, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(key, "statement", f"under {name}")
        for key, name in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(key, "statement", f"SPDX-License-Identifier: {key}")
        for key in dict(_LICENSE_NAMES)
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "statement", "All rights reserved"
    ),
)

#: Word stems used to prefilter text for scanning. Every template contains at least one.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "permission",
    "redistribut",
    "public domain",
    "cc by",
    "cc-by",
    "cc0",
)

#: Words that cannot be added to or removed from a template without changing the license.
DECISIVE_WORDS = frozenset(
    "not no never nor neither non without except only later lesser affero nc nd sa noncommercial"
    " noderivatives sharealike mit isc bsd apache mozilla mpl gnu gpl lgpl agpl cc cc0".split()
)
