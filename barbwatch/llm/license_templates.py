"""Text templates matched by the license scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text, its label, and the minimum percentage of its words that must match."""

    label: str
    text: str
    min_percent: int = 100


# The names of the three most common license families.
BASE_PHRASES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Other license names and rights statements, which also require an exact match.
OTHER_PHRASES = (
    Template("agpl", "Affero General Public License"),
    Template("lgpl", "Lesser General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("bsd", "BSD License"),
    Template("isc", "ISC License"),
    Template("cc0", "CC0 1.0"),
    Template("cc-by", "CC BY 3.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Standard license notices. Fuzzy matching detects them even if edited or missing the license name.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        70,
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        70,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
        70,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        70,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        70,
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        70,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
        70,
    ),
)

DEFAULT_TEMPLATES = BASE_PHRASES + OTHER_PHRASES + NOTICES
