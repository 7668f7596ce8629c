"""Text templates for license detection."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from importlib.resources import files

# Shorter paragraphs, such as headings, cannot identify a license alone and are merged with adjacent ones.
MIN_PARAGRAPH_WORDS = 16


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies the license ``label``. A match must cover at least ``min_coverage`` of its words, in order.

    A coverage of 1 requires consecutive words; lower values also allow substitutions and insertions.
    """

    label: str
    text: str
    min_coverage: float = 0.75


# The plain names of three common licenses.
LICENSE_NAMES = (
    LicenseTemplate("mit", "mit license", 1.0),
    LicenseTemplate("apache", "apache license", 1.0),
    LicenseTemplate("gpl", "general public license", 1.0),
)

# Short forms, and one characteristic sentence from the standard notice of each license.
LICENSE_NOTICES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved", 1.0),
    LicenseTemplate("agpl", "Affero General Public License", 1.0),
    LicenseTemplate("lgpl", "Lesser General Public License", 1.0),
    LicenseTemplate("gpl-2.0", "General Public License, version 2", 1.0),
    LicenseTemplate("gpl-3.0", "General Public License, version 3", 1.0),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0", 1.0),
    LicenseTemplate("cc-by", "CC BY 4.0", 1.0),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0", 1.0),
    LicenseTemplate("cc-by-nc", "CC BY-NC", 1.0),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    LicenseTemplate("cc-by-nd", "CC BY-ND", 1.0),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives", 1.0),
    LicenseTemplate("cc-by-sa", "CC BY-SA", 1.0),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0),
    LicenseTemplate("cc0", "CC0 1.0 Universal", 1.0),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


@cache
def license_paragraphs() -> tuple[LicenseTemplate, ...]:
    """Return a template for each paragraph of the full licenses in ``license_texts``, labelled by file name."""
    paths = sorted(
        (files("keyfold.llm") / "license_texts").iterdir(), key=lambda path: path.name
    )
    return tuple(
        LicenseTemplate(path.name.removesuffix(".txt"), paragraph)
        for path in paths
        for paragraph in dict.fromkeys(
            _split_paragraphs(path.read_text(encoding="utf-8"))
        )
    )


def _split_paragraphs(text: str) -> Iterator[str]:
    def has_min_words(passage: str) -> bool:
        return len(re.findall(r"\w+", passage)) >= MIN_PARAGRAPH_WORDS

    previous = pending = ""
    for paragraph in (" ".join(lines.split()) for lines in re.split(r"\n\s*\n", text)):
        pending = f"{pending} {paragraph}".strip()
        if has_min_words(paragraph):
            yield paragraph
        if has_min_words(pending):
            yield pending
            previous, pending = pending, ""
    if pending:
        yield f"{previous} {pending}"
