"""Text templates for common licences and licence notices, keyed by SPDX identifier."""

# Standard licence texts and headers, split into the grant clause and the remaining text.
_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability
    and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage."""
_MIT = (
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:""",
    """The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software. The software is provided "as is", without warranty of any
    kind, express or implied, including but not limited to the warranties of merchantability,
    fitness for a particular purpose and noninfringement. In no event shall the authors or
    copyright holders be liable for any claim, damages or other liability, whether in an action of
    contract, tort or otherwise, arising from, out of or in connection with the software or the use
    or other dealings in the software.""",
)
_ISC = (
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.""",
    """The software is provided "as is" and the author disclaims all warranties with regard to this
    software including all implied warranties of merchantability and fitness. In no event shall the
    author be liable for any special, direct, indirect, or consequential damages or any damages
    whatsoever resulting from loss of use, data or profits, whether in an action of contract,
    negligence or other tortious action, arising out of or in connection with the use or
    performance of this software.""",
)
_APACHE = (
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at""",
    """http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "as is" basis, without warranties or conditions of any kind,
    either express or implied. See the License for the specific language governing permissions and
    limitations under the License.""",
)
_MOZILLA = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    """If a copy of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/.""",
)
_UNLICENSE = (
    "This is free and unencumbered software released into the public domain.",
    """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software,
    either in source code form or as a compiled binary, for any purpose, commercial or
    non-commercial, and by any means.""",
)


def _build_gnu_header(name: str, version: str) -> tuple[str, str]:
    return (
        f"""This program is free software: you can redistribute it and/or modify it under the terms
        of the {name} as published by the Free Software Foundation, either version {version} of the
        License, or (at your option) any later version.""",
        f"""This program is distributed in the hope that it will be useful, but without any
        warranty; without even the implied warranty of merchantability or fitness for a particular
        purpose. See the {name} for more details. You should have received a copy of the {name}
        along with this program.""",
    )


# Full name and version of each GNU licence.
_GNU_LICENCES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_LICENCE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC,
    "Apache-2.0": _APACHE,
    "MPL-2.0": _MOZILLA,
    "Unlicense": _UNLICENSE,
    "BSD-2-Clause": (_BSD_GRANT, _BSD_DISCLAIMER),
    "BSD-3-Clause": (_BSD_GRANT + _BSD_THIRD_CLAUSE, _BSD_DISCLAIMER),
    **{
        licence: _build_gnu_header(*name_and_version)
        for licence, name_and_version in _GNU_LICENCES.items()
    },
}

# A one-sentence notice is one of these prefixes followed by one of the licence names below.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Distributed under the terms of",
    "This work is licensed under",
    "This project is licensed under",
)
_LICENCE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "MPL-2.0": "the Mozilla Public License 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0",
    **{
        licence: f"the {name}, version {version}"
        for licence, (name, version) in _GNU_LICENCES.items()
    },
    **{
        f"CC-{terms}-{version}": f"CC {terms} {version}"
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    },
}

# (SPDX identifier, template text) pairs. A licence can have multiple templates.
TEMPLATES = (
    *((licence, grant) for licence, (grant, _) in _LICENCE_TEXTS.items()),
    *(
        (licence, f"{grant} {remainder}")
        for licence, (grant, remainder) in _LICENCE_TEXTS.items()
    ),
    *(
        (licence, f"{prefix} {name}")
        for licence, name in _LICENCE_NAMES.items()
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        (licence, f"SPDX-License-Identifier: {licence}")
        for licence in _LICENCE_TEXTS | _LICENCE_NAMES
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
