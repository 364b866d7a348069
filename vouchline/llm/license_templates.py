"""Text templates for common licenses: one-line notices, standard headers and opening clauses."""

_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_NO_ENDORSEMENT_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)


def _gnu_header(name: str, version: str) -> str:
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        "later version."
    )


# Common names for each license, keyed by SPDX identifier.
LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "Unlicense": ["the Unlicense"],
}

# Format strings for one-line notices; the placeholder is the license name.
NOTICE_FORMATS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
)

# Standard headers and opening clauses.
HEADERS = {
    "AGPL-3.0": _gnu_header("GNU Affero General Public License", "3"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at",
    "BSD-2-Clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_NO_ENDORSEMENT_CLAUSE} {_BSD_DISCLAIMER}",
    "GPL-2.0": _gnu_header("GNU General Public License", "2"),
    "GPL-3.0": _gnu_header("GNU General Public License", "3"),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1": _gnu_header("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_header("GNU Lesser General Public License", "3"),
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
    "MPL was not distributed with this file, You can obtain one at",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Grants no rights. Many licenses also contain this phrase, so it applies only when no other license matches.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (spdx, notice.format(name))
        for spdx, names in LICENSE_NAMES.items()
        for name in names
        for notice in NOTICE_FORMATS
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in LICENSE_NAMES),
    *HEADERS.items(),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    (ALL_RIGHTS_RESERVED, "Copyright (c). All rights reserved."),
)
