"""Notice templates for common licenses, labelled with their SPDX identifiers."""

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} "
    "as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
    "any later version."
)
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
# "All rights reserved" grants no license by itself, but often precedes an actual license notice.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_NOTICES = [
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    ("Apache-2.0", "Apache License, Version 2.0, January 2004"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", _BSD_NOTICE),
    (
        "BSD-3-Clause",
        f"{_BSD_NOTICE} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    ("PSF-2.0", "Python Software Foundation License Version 2"),
    ("GFDL-1.3", "GNU Free Documentation License, Version 1.3"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal public domain dedication"),
    (RIGHTS_RESERVED, "All rights reserved."),
    *(
        (key, _GNU_NOTICE.format(name=name, version=version))
        for key, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (key, f"{name}, version {version}")
        for key, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (f"CC-{code}-4.0", f"Licensed under CC {code} 4.0")
        for code in _CREATIVE_COMMONS
    ),
    *(
        (f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International License")
        for code, name in _CREATIVE_COMMONS.items()
    ),
]
# (SPDX identifier, notice text) pairs. A license may have multiple templates.
TEMPLATES = (
    *_NOTICES,
    *(
        (key, f"SPDX-License-Identifier: {key}")
        for key in dict(_NOTICES)
        if key != RIGHTS_RESERVED
    ),
)
