"""Passages by which common licences are recognised, by SPDX identifier.

Each passage is one that stands in real files: a reference by name, the standard header of a source file, or
a paragraph of the permission text.  What stands in braces has to be there word for word, so that licences
which differ in a name or a version number are told apart.  An opening that several licences share is listed
under the most common of them.
"""

from __future__ import annotations


def _gnu(name: str, version: str) -> list[str]:
    """References and headers of a licence of the Free Software Foundation."""
    short = version.removesuffix(".0")
    published = f"{{GNU {name} as published by}} the Free Software Foundation"
    return [
        f"GNU {name} version {short}", f"GNU {name} v{short}",
        f"version {short} of the GNU {name}",
        f"{published}, {{either version {short} of the License}}", f"{published}, {{version {short} of the License}}",
    ]


def _creative_commons(code: str, name: str, version: str, scope: str) -> list[str]:
    return [
        f"Creative Commons {name} {version} {scope}", f"Creative Commons {name} {version} License",
        f"under CC {code} {version}", f"CC {code} {version} license",
        f"creativecommons.org/licenses/{code}/{version}",
    ]


_CC_NAMES = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

LICENSE_TEXTS: dict[str, list[str]] = {
    "MIT": [
        *(f"{how} under the MIT License" for how in ("licensed", "distributed", "available", "released", "published", "is")),
        "terms of the MIT License", "The MIT License (MIT) Copyright",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache-2.0": ["Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 license"],
    "BSD-2-Clause": ["under the BSD 2-Clause License", "with the distribution. THIS SOFTWARE IS PROVIDED BY"],
    "BSD-3-Clause": [
        "under the BSD 3-Clause License",
        "names of its contributors may be used to endorse or promote products derived from this software without specific "
        "prior written permission",
    ],
    "ISC": [
        "licensed under the ISC License",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
    ],
    "0BSD": ["fee is hereby granted. THE SOFTWARE IS PROVIDED"],
    "GPL-2.0": _gnu("General Public License", "2.0"),
    "GPL-3.0": _gnu("General Public License", "3.0"),
    "LGPL-2.0": _gnu("Library General Public License", "2.0"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3.0"),
    "AGPL-3.0": _gnu("Affero General Public License", "3.0"),
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "EPL-2.0": ["Eclipse Public License v. 2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0"],
    "BSL-1.0": [
        "Boost Software License, Version 1.0",
        "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely",
    ],
    "Unlicense": [
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form "
        "or as a compiled binary, for any purpose, commercial or non-commercial, and by any means",
    ],
    "CC0-1.0": [
        "Creative Commons CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication", "Legal Code CC0 1.0 Universal",
        "creativecommons.org/publicdomain/zero/1.0", "under the CC0 1.0",
        "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
        "waived all copyright and related or neighboring rights to",
    ],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Artistic-2.0": ["The Artistic License 2.0"],
} | {
    f"CC-{code}-{version}": _creative_commons(code, name, version, scope)
    for code, name in _CC_NAMES.items() for version, scope in (("4.0", "International"), ("3.0", "Unported"))
}

#: Tags of source files.
for _license, _texts in LICENSE_TEXTS.items():
    _texts.append(f"SPDX-License-Identifier: {_license}")
