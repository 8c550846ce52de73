"""Templates of common license notices, used to detect a document's license."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """One variant of a license notice.

    Licenses in the same ``family`` share most of their wording, so only the best match in a family is used
    to label a document. If ``phrase`` is set, the text is also searched verbatim, and an exact match always counts.
    """

    label: str
    family: str
    text: str
    phrase: bool = False


# Short license references and excerpts from standard license notices.
TEMPLATES = (
    Template("mit", "mit", "under the MIT License", phrase=True),
    Template("mit", "mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files",
    ),
    Template("apache-2", "apache", "Apache License, Version 2", phrase=True),
    Template("apache-2", "apache", "SPDX-License-Identifier: Apache-2.0"),
    Template("apache-2", "apache", "apache.org/licenses/LICENSE-2.0"),
    Template(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template("mpl-2", "mozilla", "Mozilla Public License 2.0"),
    Template("gpl", "gnu", "GNU General Public License"),
    Template("gpl-2", "gnu", "GNU General Public License, version 2"),
    Template("gpl-3", "gnu", "GNU General Public License, version 3"),
    Template("lgpl", "gnu", "GNU Lesser General Public License"),
    Template("lgpl-2.1", "gnu", "GNU Lesser General Public License, version 2.1"),
    Template("lgpl-3", "gnu", "GNU Lesser General Public License, version 3"),
    Template("agpl", "gnu", "GNU Affero General Public License"),
    Template("agpl-3", "gnu", "GNU Affero General Public License, version 3"),
    Template("cc-by", "cc", "Creative Commons Attribution"),
    Template("cc-by-sa", "cc", "CC BY-SA"),
    Template("cc-by-sa", "cc", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "cc", "CC BY-NC", phrase=True),
    Template("cc-by-nc", "cc", "Creative Commons Attribution-NonCommercial"),
    Template("cc0", "cc0", "CC0 1.0 Universal"),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("all-rights-reserved", "reserved", "All rights reserved"),
)
