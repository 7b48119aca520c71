"""Default templates for licence scanning: the names and standard notices of common public licences."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a licence. A span must reach ``min_similarity`` to match; 1 requires a word-for-word match."""

    name: str
    label: str
    text: str
    min_similarity: float = 0.8


def exact_phrase_template(text: str, label: str) -> LicenseTemplate:
    """Build a template that matches only the exact word sequence in ``text``."""
    return LicenseTemplate(text, label, text, 1.0)


# Names of the three most common licence families.
FAMILY_NAMES = (
    exact_phrase_template("mit license", "mit"),
    exact_phrase_template("apache license", "apache"),
    exact_phrase_template("general public license", "gpl"),
)

# Other licence names and standard phrases.
OTHER_NAMES = (
    exact_phrase_template("lesser general public license", "lgpl"),
    exact_phrase_template("affero general public license", "agpl"),
    exact_phrase_template("mozilla public license", "mpl"),
    exact_phrase_template("eclipse public license", "epl"),
    exact_phrase_template("bsd license", "bsd"),
    exact_phrase_template("isc license", "isc"),
    exact_phrase_template("creative commons attribution", "cc-by"),
    exact_phrase_template("cc by 3.0", "cc-by"),
    exact_phrase_template("cc by 4.0", "cc-by"),
    exact_phrase_template("cc by-sa", "cc-by-sa"),
    exact_phrase_template("cc by-nc", "cc-by-nc"),
    exact_phrase_template("cc by-nd", "cc-by-nd"),
    exact_phrase_template("attribution-sharealike", "cc-by-sa"),
    exact_phrase_template("attribution-noncommercial", "cc-by-nc"),
    exact_phrase_template("attribution-noderivatives", "cc-by-nd"),
    exact_phrase_template("cc0 1.0", "cc0"),
    exact_phrase_template("all rights reserved", "all-rights-reserved"),
)

# Licence grant clauses, which are often copied with minor edits and without the licence name.
NOTICES = (
    LicenseTemplate(
        "mit notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    LicenseTemplate(
        "apache notice",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "gpl notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "bsd notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (*FAMILY_NAMES, *OTHER_NAMES, *NOTICES)
