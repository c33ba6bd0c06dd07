"""Wording by which works are put under a licence, by SPDX identifier.

``NAMES`` are short forms. ``PASSAGES`` are the standard file headers and the
passages of full licence texts that tell one licence from another.
"""

#: Says that no licence is given; SPDX has no identifier for it.
RESERVED = "LicenseRef-All-Rights-Reserved"

NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0": [
        "AGPL-3.0-only",
        "GNU Affero General Public License, version 3",
        "GNU Affero General Public License v3.0",
        "GNU AGPLv3",
        "AGPLv3",
    ],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "2-clause BSD license"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "3-clause BSD license"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC-BY-3.0": ["CC BY 3.0", "Creative Commons Attribution 3.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-SA-3.0": ["CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 3.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero v1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License - v 2.0", "Eclipse Public License, Version 2.0"],
    "GPL-1.0-or-later": ["GNU General Public License"],
    "GPL-2.0": [
        "GPL-2.0-only",
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GNU GPLv2",
        "GPLv2",
    ],
    "GPL-3.0": [
        "GPL-3.0-only",
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GNU GPLv3",
        "GPLv3",
    ],
    "ISC": ["ISC License"],
    "LGPL-2.1": [
        "LGPL-2.1-only",
        "GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License v2.1",
        "LGPLv2.1",
    ],
    "LGPL-3.0": [
        "LGPL-3.0-only",
        "GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License v3.0",
        "LGPLv3",
    ],
    "MIT": ["MIT License", "MIT licensed"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License"],
    RESERVED: ["All rights reserved"],
}

_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} as published by the "
    "Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

PASSAGES = {
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        'granted. THE SOFTWARE IS PROVIDED "AS IS"'
    ],
    "AGPL-3.0-or-later": [_GNU_HEADER.format(kind="Affero General Public License", version="3")],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at"
    ],
    "BSD-2-Clause": [_BSD_CONDITIONS],
    "BSD-3-Clause": [
        _BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
        "execute, and transmit the Software"
    ],
    "GPL-2.0-or-later": [_GNU_HEADER.format(kind="General Public License", version="2")],
    "GPL-3.0-or-later": [_GNU_HEADER.format(kind="General Public License", version="3")],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "LGPL-2.1-or-later": [_GNU_HEADER.format(kind="Lesser General Public License", version="2.1")],
    "LGPL-3.0-or-later": [_GNU_HEADER.format(kind="Lesser General Public License", version="3")],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software"
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:"
    ],
}
