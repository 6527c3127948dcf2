"""License phrases and notice templates used by the license scan."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice. Templates in a ``family`` are similar, so only a block's best match counts."""

    label: str
    family: str
    text: str


# License names matched as consecutive words, mapped to their labels.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "General Public License as published by the Free Software Foundation"
)
_GNU_VARIANTS = {"gpl": "", "lgpl": "Lesser", "agpl": "Affero"}

_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Grant clauses and standard one-line notices of widely used licenses.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "mit", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "apache", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "all-rights-reserved", "all-rights-reserved", "All rights reserved"
    ),
    *(
        LicenseTemplate(label, "gnu", text.format(variant))
        for label, variant in _GNU_VARIANTS.items()
        for text in (_GNU_GRANT, "licensed under the GNU {} General Public License")
    ),
    *(
        LicenseTemplate(f"cc-{code}", "creative commons", text)
        for code, name in _CREATIVE_COMMONS.items()
        for text in (f"Licensed under CC {code}", f"Creative Commons {name} License")
    ),
    *(
        LicenseTemplate(label, label, f"SPDX-License-Identifier: {label}")
        for label in ("mit", "apache", "bsd", "isc", "mpl", "unlicense", *_GNU_VARIANTS)
    ),
)
