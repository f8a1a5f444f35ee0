"""Text templates for detecting common licences, keyed by SPDX identifier.

Each licence has short notices that name it and, if commonly quoted, its standard grant clause.
Licence files are also matched against the full texts; long ones are stored in ``licence_texts``.
"""

import re
from importlib.resources import files

PROPRIETARY = "LicenseRef-Proprietary"

# The GNU licences and their versions.
_GNU_LICENCES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
# Creative Commons licence abbreviations and their full names.
_CREATIVE_COMMONS_LICENCES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_LICENCE_NOTICES = {
    "MIT": [
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions.",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD_GRANT],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission.",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "CC0 1.0 Universal Public Domain Dedication",
    ],
    **{
        licence: [
            f"Licensed under the GNU {name}, version {version}.",
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {name} as published by the Free Software Foundation, either version "
            f"{version} of the License, or (at your option) any later version.",
        ]
        for licence, (name, version) in _GNU_LICENCES.items()
    },
    **{
        f"CC-{short}-4.0": [
            f"Licensed under CC {short} 4.0.",
            f"Creative Commons {long} 4.0 International License",
        ]
        for short, long in _CREATIVE_COMMONS_LICENCES.items()
    },
}

TEMPLATES = {
    **{
        name: [*texts, f"SPDX-License-Identifier: {name}"]
        for name, texts in _LICENCE_NOTICES.items()
    },
    PROPRIETARY: ["All rights reserved."],
}

_BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors as is and any express or "
    "implied warranties, including, but not limited to, the implied warranties of merchantability "
    "and fitness for a particular purpose are disclaimed. In no event shall the copyright holder "
    "or contributors be liable for any direct, indirect, incidental, special, exemplary, or "
    "consequential damages (including, but not limited to, procurement of substitute goods or "
    "services; loss of use, data, or profits; or business interruption) however caused and on any "
    "theory of liability, whether in contract, strict liability, or tort (including negligence or "
    "otherwise) arising in any way out of the use of this software, even if advised of the "
    "possibility of such damage."
)
# The text that follows the grant clause in each short licence.
_TEXT_AFTER_GRANT = {
    "MIT": (
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software. The Software is provided as is, without warranty of "
        "any kind, express or implied, including but not limited to the warranties of "
        "merchantability, fitness for a particular purpose and noninfringement. In no event shall "
        "the authors or copyright holders be liable for any claim, damages or other liability, "
        "whether in an action of contract, tort or otherwise, arising from, out of or in "
        "connection with the Software or the use or other dealings in the Software."
    ),
    "BSD-2-Clause": _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_DISCLAIMER,
    "ISC": (
        "The software is provided as is and the author disclaims all warranties with regard to "
        "this software including all implied warranties of merchantability and fitness. In no "
        "event shall the author be liable for any special, direct, indirect, or consequential "
        "damages or any damages whatsoever resulting from loss of use, data or profits, whether in "
        "an action of contract, negligence or other tortious action, arising out of or in "
        "connection with the use or performance of this software."
    ),
}
_NETWORK_CLAUSE = (
    "Remote Network Interaction. Notwithstanding any other provision of this License, if you "
    "modify the Program, your modified version must prominently offer all users interacting with "
    "it remotely through a computer network (if your version supports such interaction) an "
    "opportunity to receive the Corresponding Source of your version by providing access to the "
    "Corresponding Source from a network server at no charge, through some standard or customary "
    "means of facilitating copying of software."
)


def _build_full_texts() -> dict[str, str]:
    paths = (files(__package__) / "licence_texts").iterdir()
    texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in paths
    }
    texts |= {
        name: f"{_LICENCE_NOTICES[name][-1]} {rest}"
        for name, rest in _TEXT_AFTER_GRANT.items()
    }
    # The AGPL is the GPL text with a different name and an added network use clause.
    affero_text = re.sub(r"(?i)GNU\s+General", "GNU Affero General", texts["GPL-3.0"])
    return texts | {"AGPL-3.0": f"{affero_text} {_NETWORK_CLAUSE}"}


FULL_TEXTS = _build_full_texts()
