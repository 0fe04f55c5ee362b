"""Default (label, text) templates for the license scanner: names and standard notices of common licenses."""

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
    "Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_GNU_LICENSES = [
    ("gpl-2", "GNU General Public License", "2"),
    ("gpl-3", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "3"),
    ("agpl-3", "GNU Affero General Public License", "3"),
]

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

_CREATIVE_COMMONS = [
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
]

NOTICES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("mit", "under the terms of the MIT License"),
    (
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("bsd-2-clause", _BSD_CONDITIONS),
    (
        "bsd-3-clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    ("mpl-2", "Mozilla Public License Version 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", "CC0 1.0 Universal"),
    *(
        (label, _GNU_NOTICE.format(name=name, version=version))
        for label, name, version in _GNU_LICENSES
    ),
    *((label, f"{name}, version {version}") for label, name, version in _GNU_LICENSES),
    *((label, f"Creative Commons {terms} 4.0") for label, terms in _CREATIVE_COMMONS),
    *((label, f"{label} 4.0") for label, _ in _CREATIVE_COMMONS),
)
