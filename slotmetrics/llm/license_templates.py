"""Default templates for licence scanning: one-line notices, titles and standard paragraphs.

Notices for different licences share most of their words, so each name and version is marked as a required phrase.
"""

# SPDX identifiers mapped to the names commonly used for them in licence notices.
LICENSE_NAMES = {
    "MIT": ("the [[MIT License]]",),
    "ISC": ("the [[ISC License]]",),
    "Apache-2.0": ("the [[Apache License, Version 2.0]]", "the [[Apache License 2.0]]"),
    "BSD-2-Clause": ("the [[BSD 2-Clause]] License",),
    "BSD-3-Clause": ("the [[BSD 3-Clause]] License",),
    "MPL-2.0": ("the [[Mozilla Public License, version 2.0]]",),
    "GPL-2.0": ("the [[GNU General Public]] License, [[version 2]]",),
    "GPL-3.0": ("the [[GNU General Public]] License, [[version 3]]",),
    "LGPL-2.1": ("the GNU [[Lesser General Public]] License, [[version 2.1]]",),
    "LGPL-3.0": ("the GNU [[Lesser General Public]] License, [[version 3]]",),
    "AGPL-3.0": ("the GNU [[Affero General Public]] License, [[version 3]]",),
    "CC0-1.0": ("[[CC0 1.0]]",),
}
# Creative Commons licence abbreviations mapped to their full names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
LICENSE_NAMES |= {
    f"CC-{short_name}-4.0": (
        f"[[CC {short_name} 4.0]]",
        f"a [[Creative Commons {full_name} 4.0]] International License",
    )
    for short_name, full_name in CREATIVE_COMMONS.items()
}
NOTICES = (
    "Licensed under {}",
    "This work is licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "under the terms of {}",
)

# Opening titles of the long licences, used to identify their licence files.
TITLES = {
    "Apache-2.0": "[[Apache License, Version 2.0]], January 2004, http://www.apache.org/licenses/",
    "MPL-2.0": "[[Mozilla Public License Version 2.0]]",
    "GPL-2.0": "[[GNU General Public License, Version 2, June]] 1991",
    "GPL-3.0": "[[GNU General Public License, Version 3, 29]] June 2007",
    "LGPL-2.1": "GNU [[Lesser General Public License, Version 2.1, February]] 1999",
    "LGPL-3.0": "GNU [[Lesser General Public License, Version 3, 29]] June 2007",
    "AGPL-3.0": "GNU [[Affero General Public License, Version 3, 19]] November 2007",
    "CC0-1.0": "[[CC0 1.0]] Universal",
}

# Standard licence paragraphs, as published by the licence stewards.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_REST = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. The software is provided "as is", without warranty of any kind, express or implied,
including but not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or other
liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the
software or the use or other dealings in the software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_APACHE_HEADER = """Licensed under the [[Apache License, Version 2.0]] (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at"""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
[[endorse or promote]] products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in
any way out of the use of this software, even if advised of the possibility of such damage."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]]. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of {} as
published by the Free Software Foundation, either {} of the License, or (at your option) any later version."""


def default_templates() -> list[tuple[str, str]]:
    """Return the built-in (licence identifier, template text) pairs."""
    return [
        *(
            (spdx_id, notice)
            for spdx_id, names in LICENSE_NAMES.items()
            for name in names
            for notice in _notice_templates(name)
        ),
        *(
            (spdx_id, f"SPDX-License-[[Identifier: {spdx_id}]]")
            for spdx_id in LICENSE_NAMES
        ),
        *(
            (spdx_id, _GNU_HEADER.format(*names[0].split(", ")))
            for spdx_id, names in LICENSE_NAMES.items()
            if "GPL" in spdx_id
        ),
        *TITLES.items(),
        ("MIT", _MIT_GRANT),
        ("MIT", f"{_MIT_GRANT} {_MIT_REST}"),
        ("ISC", _ISC_GRANT),
        ("Apache-2.0", _APACHE_HEADER),
        ("BSD-2-Clause", f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}"),
        ("BSD-3-Clause", f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"),
        ("BSD-3-Clause", _BSD_THIRD_CLAUSE),
        ("MPL-2.0", _MPL_HEADER),
        (
            "Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]


def _notice_templates(name: str) -> list[str]:
    """Build the notice templates for a licence name.

    A long name makes up most of its notice, so "under the" is also required to avoid matching a bare mention.
    """
    return [
        notice.format(name).replace("under the", "[[under the]]") for notice in NOTICES
    ]
