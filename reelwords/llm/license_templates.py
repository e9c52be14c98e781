"""Default text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license, named by its SPDX identifier where one exists."""

    license: str
    text: str


# Verbs and license names used to build one-line notices of the form "<verb> under <name>".
_NOTICE_VERBS = ("Licensed", "Released", "Distributed", "Available")
_NOTICE_NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "BSL-1.0": "the Boost Software License, Version 1.0",
    "CC0-1.0": "CC0 1.0",
    "EPL-2.0": "the Eclipse Public License 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
}

# Creative Commons license abbreviations, their full names, and the versions in use.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)

# Grant clauses from standard license headers, plus the "All rights reserved" notice.
_LICENSE_HEADERS = {
    "All-Rights-Reserved": "All rights reserved.",
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "GPL-2.0": _GNU_HEADER.format(2),
    "GPL-3.0": _GNU_HEADER.format(3),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def get_standard_templates() -> list[LicenseTemplate]:
    """Return templates for the headers and one-line notices of common public licenses."""
    names = list(_NOTICE_NAMES.items())
    for abbreviation, full_name in _CREATIVE_COMMONS_TERMS.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            variants = (
                f"CC {abbreviation} {version}",
                f"a Creative Commons {full_name} {version}",
            )
            names += [(f"CC-{abbreviation}-{version}", variant) for variant in variants]
    notices = [
        LicenseTemplate(spdx_id, f"{verb} under {name}")
        for spdx_id, name in names
        for verb in _NOTICE_VERBS
    ]
    return notices + [LicenseTemplate(*header) for header in _LICENSE_HEADERS.items()]
