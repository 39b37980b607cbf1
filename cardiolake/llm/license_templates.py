"""Text templates for common license notices, keyed by SPDX identifier."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """One variant of a license notice. Matching ignores case, punctuation and line breaks in ``wording``."""

    license: str
    wording: str


# The published permission paragraphs and standard headers.
_PARAGRAPHS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License.""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}
_THIRD_BSD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""
_GNU_HEADER = "under the terms of the {name} as published by the Free Software Foundation, either version {version}"

# License names as they appear in one-line notices.
_NAMES = {
    "MIT": "MIT License",
    "ISC": "ISC License",
    "Apache-2.0": "Apache License, Version 2.0",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
}
_GNU_NAMES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_COMMONS_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_COMMONS_VERSIONS = ("3.0", "4.0")


def common_templates() -> tuple[Template, ...]:
    """Return full and one-line notice templates for common software and Creative Commons licenses."""
    notices = [
        *_PARAGRAPHS.items(),
        ("BSD-3-Clause", f"{_PARAGRAPHS['BSD-2-Clause']} {_THIRD_BSD_CLAUSE}"),
        *((spdx_id, f"under the {name}") for spdx_id, name in _NAMES.items()),
        ("CC0-1.0", "under CC0 1.0"),
    ]
    for family, (name, versions) in _GNU_NAMES.items():
        for version in versions:
            notices.append(
                (f"{family}-{version}", f"under the {name}, version {version}")
            )
            notices.append(
                (f"{family}-{version}", _GNU_HEADER.format(name=name, version=version))
            )
    for kind in _COMMONS_KINDS:
        full_name = " ".join(_COMMONS_TERMS[term] for term in kind.split("-"))
        for version in _COMMONS_VERSIONS:
            notices.append((f"CC-{kind}-{version}", f"CC {kind} {version}"))
            notices.append(
                (f"CC-{kind}-{version}", f"Creative Commons {full_name} {version}")
            )
    return tuple(Template(*pair) for pair in notices)
