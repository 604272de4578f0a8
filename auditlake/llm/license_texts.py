"""The names and standard notices of common public licences."""

# Maps the main licence family names to their labels.
FAMILY_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_CREATIVE_COMMONS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")

# Extends FAMILY_PHRASES with additional families and specific versions.
PHRASES = {
    **FAMILY_PHRASES,
    "all rights reserved": "all-rights-reserved",
    "apache license version 2.0": "apache-2.0",
    "creative commons attribution": "cc-by",
    "cc0 1.0": "cc0-1.0",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    **{
        f"cc {terms} {version}": f"cc-{terms}-{version}"
        for terms in _CREATIVE_COMMONS
        for version in ("2.0", "2.5", "3.0", "4.0")
    },
    **{
        f"spdx license identifier {label}": label
        for label in (
            "apache-2.0",
            "bsd-2-clause",
            "bsd-3-clause",
            "gpl-2.0",
            "gpl-3.0",
            "isc",
            "mit",
            "mpl-2.0",
        )
    },
}

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License
for more details."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

# The grant of rights for each licence, as it appears in file headers.
NOTICES = {
    "agpl-3.0": _GNU_NOTICE.format(kind="Affero General", version="3", work="program"),
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    "bsd-2-clause": _BSD_CONDITIONS,
    "bsd-3-clause": f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "gpl-2.0": _GNU_NOTICE.format(kind="General", version="2", work="program"),
    "gpl-3.0": _GNU_NOTICE.format(kind="General", version="3", work="program"),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "lgpl-2.1": _GNU_NOTICE.format(
        kind="Lesser General", version="2.1", work="library"
    ),
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}
