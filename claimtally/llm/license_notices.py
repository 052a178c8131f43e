"""Reference licence notices, plus hard negatives that use similar wording."""

from dataclasses import dataclass

UNKNOWN = "unknown"


@dataclass(frozen=True)
class Notice:
    family: str
    text: str


# Templates for notices that refer to a licence by name.
_NOTICE_TEMPLATES = (
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}.",
    "SPDX-License-Identifier: {}",
)

# Licence names and SPDX identifiers by family. The unknown family holds generic phrases that identify no licence.
_LICENSE_NAMES = {
    "agpl": ("GNU Affero General Public License", "AGPL-3.0", "AGPLv3"),
    "apache": ("Apache License, Version 2.0", "Apache License", "Apache-2.0"),
    "bsd": ("BSD License", "BSD-2-Clause", "BSD-3-Clause"),
    "cc-by": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 3.0",
        "CC BY 4.0",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial License",
        "CC BY-NC 4.0",
        "CC BY-NC-ND",
        "CC BY-NC-SA",
    ),
    "cc-by-nd": (
        "Creative Commons Attribution-NoDerivatives License",
        "CC BY-ND",
        "CC BY-ND 4.0",
    ),
    "cc-by-sa": (
        "Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
    ),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License, version 3",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv3",
    ),
    "lgpl": ("GNU Lesser General Public License", "LGPL-2.1", "LGPL-3.0"),
    "mit": ("MIT License", "MIT"),
    "mpl": ("Mozilla Public License", "MPL-2.0"),
    "public-domain": (
        "CC0 1.0 Universal Public Domain Dedication",
        "CC0-1.0",
        "Unlicense",
    ),
    UNKNOWN: (
        "following license",
        "license, version 2.0",
        "public license",
        "same terms",
        "general law",
        "version 3",
    ),
}

# Licence header boilerplate, plus unrelated sentences with overlapping vocabulary as hard negatives.
_LICENSE_SENTENCES = {
    "apache": (
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    UNKNOWN: (
        "A licensed driver must carry a valid license at all times.",
        "All seats are reserved for members of the general public.",
        "All people have equal rights under the law.",
        "Version 2.0 of the Apache server was released last week.",
        "Researchers at MIT published their work on distributed software.",
        "Er kam mit dem Zug.",
        "The gnu is a large antelope.",
        "Install version 3.0 or 4.0 on BSD, and cc the team.",
        "Creative work is available free of charge in the House of Commons library.",
        "The domain is subject to the following terms and conditions.",
    ),
}


def standard_notices() -> list[Notice]:
    """Return reference notices for thirteen licence families, plus hard negatives labelled ``unknown``."""
    templated = [
        Notice(family, template.format(name))
        for family in _LICENSE_NAMES
        for name in _LICENSE_NAMES[family]
        for template in _NOTICE_TEMPLATES
    ]
    return templated + [
        Notice(family, sentence)
        for family in _LICENSE_SENTENCES
        for sentence in _LICENSE_SENTENCES[family]
    ]
