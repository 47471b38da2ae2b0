"""Standard notice texts for common licenses."""

# Pairs of (license or license family, notice text).
_NOTICE_TEXTS = (
    ("AGPL", "licensed under the GNU Affero General Public License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    ("CC-BY-4.0", "licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under CC BY-NC 4.0"),
    (
        "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("CC-BY-ND-4.0", "licensed under CC BY-ND 4.0"),
    (
        "CC-BY-ND-4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    ("CC-BY-SA-4.0", "licensed under CC BY-SA 4.0"),
    (
        "CC-BY-SA-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("GPL", "licensed under the GNU General Public License"),
    ("GPL", "under the terms of the GNU General Public License"),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("MIT", "released under the MIT License"),
    ("MIT", "licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("Proprietary", "All rights reserved"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# Source files often have only an SPDX tag. The names above are SPDX identifiers or their prefixes.
_SPDX_LICENSES = sorted({name for name, _ in _NOTICE_TEXTS} - {"Proprietary"})

NOTICES = (
    *_NOTICE_TEXTS,
    *((name, f"SPDX-License-Identifier: {name}") for name in _SPDX_LICENSES),
)
