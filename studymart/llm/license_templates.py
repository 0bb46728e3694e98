"""Text templates matched by the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text and its label. ``tolerance`` is the maximum word edit distance as a fraction of its word count."""

    name: str
    label: str
    text: str
    tolerance: float = 0.0


# The three mentions whose occurrence counts and positions appear in license reports.
BASE_MENTIONS = (
    Template("mit-mention", "mit", "under the MIT license"),
    Template("apache-mention", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc-mention", "cc-by-nc", "CC BY-NC"),
)

# Other short mentions. They differ from related licenses by a single word, so they require an exact match.
OTHER_MENTIONS = (
    Template("gpl-mention", "gpl", "GNU General Public License"),
    Template("lgpl-mention", "lgpl", "GNU Lesser General Public License"),
    Template("agpl-mention", "agpl", "GNU Affero General Public License"),
    Template("cc-by-sa-mention", "cc-by-sa", "CC BY-SA"),
    Template("cc-by-nc-name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("rights-reserved", "all-rights-reserved", "All rights reserved"),
)

# The opening words of standard license notices, which are often quoted with small changes.
NOTICES = (
    Template(
        "mit-grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        0.2,
    ),
    Template(
        "apache-notice",
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        0.2,
    ),
    Template(
        "bsd-grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.2,
    ),
    Template(
        "isc-grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        0.2,
    ),
    Template(
        "mpl-notice",
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file",
        0.2,
    ),
    Template(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.2,
    ),
)

TEMPLATES = BASE_MENTIONS + OTHER_MENTIONS + NOTICES
