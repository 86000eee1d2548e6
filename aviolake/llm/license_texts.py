"""Licence notices and licence texts to look for, by SPDX identifier.

Several passages may stand for one licence: its full text, the notice that its
steward recommends for source files, and the short forms people write.
"""

#: The names by which people refer to a licence in a sentence.
LICENSE_NAMES: list[tuple[str, str]] = [
    ("MIT", "the MIT License"),
    ("MIT", "MIT"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("Apache-2.0", "Apache 2.0"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("GPL-3.0", "the GNU General Public License v3.0"),
    ("GPL-3.0", "the GNU GPL v3"),
    ("GPL-3.0", "the GPLv3"),
    ("GPL-3.0", "GPL 3.0"),
    ("GPL-3.0-or-later", "the GNU General Public License v3.0 or later"),
    ("GPL-3.0-or-later", "GPL 3.0 or later"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-2.0", "the GNU General Public License v2.0"),
    ("GPL-2.0", "the GNU GPL v2"),
    ("GPL-2.0", "the GPLv2"),
    ("GPL-2.0", "GPL 2.0"),
    ("GPL-2.0-or-later", "the GNU General Public License v2.0 or later"),
    ("GPL-2.0-or-later", "GPL 2.0 or later"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "the GNU Lesser General Public License v3.0"),
    ("LGPL-3.0", "the LGPLv3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License v3.0"),
    ("AGPL-3.0", "the AGPLv3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("MPL-2.0", "the MPL 2.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    ("ISC", "the ISC License"),
    ("BSD", "the BSD License"),
    ("BSD", "the 2-Clause BSD License"),
    ("BSD", "the BSD 2-Clause License"),
    ("BSD", "the 3-Clause BSD License"),
    ("BSD", "the BSD 3-Clause License"),
    ("Zlib", "the zlib License"),
]

#: What stands before such a name. A longer beginning would outweigh the name, and any licence would resemble it.
SHORT_FORMS = ["Licensed under {}.", "Released under {}.", "Distributed under {}.", "Terms of {}."]

_PASSAGES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific '
        "language governing permissions and limitations under the License.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    (
        "AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("GPL", "This work is licensed under the GNU General Public License."),
    ("LGPL", "This work is licensed under the GNU Lesser General Public License."),
    ("AGPL", "This work is licensed under the GNU Affero General Public License."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    (
        "CC-BY-NC-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    (
        "CC-BY-NC-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
        "for any damages arising from the use of this software.",
    ),
    ("Unlicense", "Under the Unlicense."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

LICENSE_PASSAGES: list[tuple[str, str]] = list(
    dict.fromkeys([*_PASSAGES, *((license, form.format(name)) for license, name in LICENSE_NAMES for form in SHORT_FORMS)])
)
