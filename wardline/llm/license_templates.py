"""Templates for common license notices, keyed by SPDX identifier where one exists.

A template may contain placeholders: ``<holder>`` for a name, ``<number>`` for an optional clause number, and a
trailing ``<expression>`` for an SPDX expression, which is reported as the notice's license.
"""

Template = tuple[str, str]

EXPRESSION = "<expression>"

# Texts are only scanned if they contain one of these keywords after lowercasing. Every template contains one.
LICENSE_KEYWORDS = (
    "licen",
    "rights reserved",
    "cc by",
    "cc-by",
    "cc0",
    "creative commons",
    "public domain",
    "copyright notice",
)

# License names used in one-line notices, such as "released under the MIT License".
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, v. 2.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "CC0-1.0": ["CC0 1.0"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
}
# The variant, version and date of each GNU license, followed by the title lines of other licenses' full texts.
GNU_LICENSES = {
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
}
LICENSE_TITLES = {
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "MPL-2.0": "Mozilla Public License Version 2.0, 1. Definitions",
    "EPL-2.0": "Eclipse Public License - v 2.0. The accompanying program is provided",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "Creative Commons Legal Code, CC0 1.0 Universal",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3, 3 November 2008",
}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

# Grant clauses for licenses whose notices quote the license text rather than name it.
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: <number> Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. <number> Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
BSD_ADVERTISING = (
    "<number> All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by <holder>."
)
BSD_ENDORSEMENT = (
    "<number> Neither the name of <holder> nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
LICENSE_EXCERPTS = {
    "all-rights-reserved": "All rights reserved.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD-2-Clause": BSD_GRANT,
    "BSD-3-Clause": f"{BSD_GRANT} {BSD_ENDORSEMENT}",
    "BSD-4-Clause": f"{BSD_GRANT} {BSD_ADVERTISING} {BSD_ENDORSEMENT}",
}


def standard_templates() -> list[Template]:
    """Build the default ``(license ID, template text)`` pairs. A license may have several templates."""
    names, titles = [
        (license_id, name)
        for license_id in LICENSE_NAMES
        for name in LICENSE_NAMES[license_id]
    ], list(LICENSE_TITLES.items())
    for license_id, (variant, version, date) in GNU_LICENSES.items():
        name = f"the GNU {variant} Public License"
        fsf_clause = f"as published by the Free Software Foundation, either version {version} of the License"
        names += [
            (license_id, f"{name}, version {version}"),
            (license_id, f"{name} {fsf_clause}"),
        ]
        titles.append((license_id, f"{name}, version {version}, {date}"))
    for abbreviation, full_name in CREATIVE_COMMONS_TERMS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            aliases = (f"CC {abbreviation}", f"a Creative Commons {full_name}")
            names += [
                (f"CC-{abbreviation}-{version}", f"{name} {version}")
                for name in aliases
            ]
    sentences = [(license_id, f"under {name}") for license_id, name in names]
    fields = [
        (license_id, f"License: {name}")
        for license_id, name in names
        if not name.startswith("CC")
    ]
    fields += [(license_id, f"License: {license_id}") for license_id in dict(names)]
    return [
        *sentences,
        *titles,
        *fields,
        (EXPRESSION, f"SPDX-License-Identifier: {EXPRESSION}"),
        *LICENSE_EXCERPTS.items(),
    ]
