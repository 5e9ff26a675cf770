"""Built-in licences by SPDX id: their published texts, file headers and one-line notices.

Texts and headers are stored as `<id>.txt` in this package's `texts` and `headers` folders.
"""

from importlib.resources import files

# The names used for each licence in titles and notices.
LICENCE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2"],
    "GPL-3.0-only": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "Zlib": ["zlib License"],
}

# These are published without a title, but copies often add one.
UNTITLED_LICENCES = ["0BSD", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "Zlib"]

NOTICE_PREFIXES = [
    "Distributed under",
    "Licensed under",
    "Released under",
    "This project is licensed under",
    "This work is licensed under",
]


def load_published_texts(folder: str) -> dict[str, str]:
    """Return the contents of each file in the `texts` or `headers` folder, keyed by licence id."""
    licence_files = sorted(
        (files(__name__) / folder).iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in licence_files
    }


def build_licence_variants() -> list[tuple[str, str]]:
    """Return `(licence, text)` for every variant: full text, titled text, header or notice."""
    texts = load_published_texts("texts")
    variants = [*texts.items(), *load_published_texts("headers").items()]
    variants.append(("LicenseRef-All-Rights-Reserved", "All rights reserved."))
    for licence, names in LICENCE_NAMES.items():
        aliases = [article + name for name in names for article in ("", "the ", "a ")]
        variant_texts = [
            f"{prefix} {name}"
            for prefix in NOTICE_PREFIXES
            for name in (licence, *aliases)
        ]
        variant_texts.append(f"SPDX-License-Identifier: {licence}")
        if licence in UNTITLED_LICENCES:
            variant_texts += [f"{title}\n{texts[licence]}" for title in aliases]
        variants += [(licence, text) for text in variant_texts]
    return variants
