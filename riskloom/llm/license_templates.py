"""Phrase and notice templates used by the license scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies the license `label`. A `min_similarity` of 1 requires a word-for-word match."""

    label: str
    text: str
    min_similarity: float = 0.7


# Minimal phrases that indicate a document's licensing terms.
PHRASES = (
    LicenseTemplate("cc-by", "cc by", 1.0),
    LicenseTemplate("gpl", "general public license", 1.0),
    LicenseTemplate("reserved", "all rights reserved", 1.0),
)

# The names of common public licenses, and the opening words of their standard notices.
NOTICES = (
    LicenseTemplate("agpl", "GNU Affero General Public License", 1.0),
    LicenseTemplate(
        "apache-2.0", "Licensed under the Apache License, Version 2.0", 0.75
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution", 1.0),
    LicenseTemplate("cc-by-nc", "CC BY-NC", 1.0),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    LicenseTemplate("cc-by-nd", "CC BY-ND", 1.0),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives", 1.0),
    LicenseTemplate("cc-by-sa", "CC BY-SA", 1.0),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0),
    LicenseTemplate("cc0", "CC0 1.0 Universal", 1.0),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", 1.0),
    LicenseTemplate("mit", "under the MIT License", 1.0),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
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

TEMPLATES = PHRASES + NOTICES
