"""Default templates for license scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license. `verbatim` templates require an exact phrase match; others allow a partial match."""

    label: str
    text: str
    verbatim: bool = False


# Common license names.
NAME_TEMPLATES = (
    Template("gpl", "GNU General Public License", verbatim=True),
    Template("apache", "Apache License", verbatim=True),
    Template("cc-by", "CC BY", verbatim=True),
    Template("mit", "MIT License", verbatim=True),
)

# Distinctive phrases from the standard notices of widely used licenses.
NOTICE_TEMPLATES = (
    Template("agpl", "GNU Affero General Public"),
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS basis, without warranties or conditions of any kind",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 Universal Public Domain Dedication"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template("lgpl", "GNU Lesser General Public"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
