"""Text templates for common licenses and their short notices, keyed by SPDX identifier."""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_NO_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""


def _build_gnu_templates(variant: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under the GNU {variant} Public License, version {version}.",
        f"""This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU {variant} Public License as published by the Free Software Foundation, either
        version {version} of the License, or (at your option) any later version.""",
    )


def _build_creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"creativecommons.org/licenses/{code}/4.0",
    )


_LICENSE_TEXTS = {
    "AGPL-3.0": _build_gnu_templates("Affero General", "3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ),
    "BSD-2-Clause": (_BSD_CONDITIONS + _BSD_DISCLAIMER,),
    "BSD-3-Clause": (_BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC0-1.0": (
        "CC0 1.0 Universal Public Domain Dedication",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    "GPL-2.0": _build_gnu_templates("General", "2"),
    "GPL-3.0": _build_gnu_templates("General", "3"),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    "LGPL-2.1": _build_gnu_templates("Lesser General", "2.1"),
    "LGPL-3.0": _build_gnu_templates("Lesser General", "3"),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

TEMPLATES = {
    name: (f"SPDX-License-Identifier: {name}", *texts)
    for name, texts in _LICENSE_TEXTS.items()
}
