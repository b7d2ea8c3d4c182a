"""Templates for common license notices."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice template and its license label. An ``exact`` notice must match word for word.

    Other notices allow fuzzy matches but must contain ``essence``: the required phrase, usually the
    license name, that distinguishes the notice from similar wording with different terms.
    """

    label: str
    text: str
    essence: str = ""
    exact: bool = False


LICENSE_NAMES = (
    Notice("mit", "MIT License", exact=True),
    Notice("apache", "Apache License", exact=True),
    Notice("gpl", "General Public License", exact=True),
)

_GNU_LICENSES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_GNU_WORDINGS = (
    "licensed under the {}",
    "is free software: you can redistribute it and/or modify it under the terms of the {} as "
    "published by the Free Software Foundation",
)
_CREATIVE_COMMONS_LICENSES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# SPDX identifiers by license label.
_SPDX_IDENTIFIERS = {
    "mit": ("MIT",),
    "apache": ("Apache-1.1", "Apache-2.0"),
    "bsd": ("0BSD", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"),
    "isc": ("ISC",),
    "mpl": ("MPL-1.1", "MPL-2.0"),
    "unlicense": ("Unlicense",),
    "cc0": ("CC0-1.0",),
    "gpl": ("GPL-2.0", "GPL-3.0"),
    "lgpl": ("LGPL-2.0", "LGPL-2.1", "LGPL-3.0"),
    "agpl": ("AGPL-3.0",),
    **{label: (f"{label.upper()}-4.0",) for label in _CREATIVE_COMMONS_LICENSES},
}

# The opening words of each license's standard notice, plus common one-line declarations.
NOTICES = (
    *LICENSE_NAMES,
    Notice("mit", "Released under the MIT License", "MIT"),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        "free of charge",
    ),
    Notice("apache", "Licensed under the Apache License, Version 2.0", "Apache"),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "are permitted",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "for any purpose",
    ),
    Notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "Mozilla",
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "public domain",
    ),
    Notice("cc0", "CC0 1.0 Universal", "CC0"),
    Notice("proprietary", "All rights reserved", "All rights"),
    *(
        Notice(label, template.format(name), name.removesuffix(" License"))
        for label, name in _GNU_LICENSES.items()
        for template in _GNU_WORDINGS
    ),
    *(
        Notice(label, template.format(required_phrase), required_phrase)
        for label, name in _CREATIVE_COMMONS_LICENSES.items()
        for template, required_phrase in (
            ("licensed under {} 4.0", label),
            (
                "licensed under a {} 4.0 International License",
                f"Creative Commons {name}",
            ),
        )
    ),
    *(
        Notice(
            label, f"SPDX-License-Identifier: {identifier}", f"Identifier: {identifier}"
        )
        for label, identifiers in _SPDX_IDENTIFIERS.items()
        for identifier in identifiers
    ),
)
