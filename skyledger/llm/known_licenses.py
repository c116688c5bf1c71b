"""Default reference data for licence scanning: full texts, headers and one-line notices."""

import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    explode,
    inline,
    lit,
    regexp_replace,
    replace,
    url_decode,
)

from skyledger.llm.expressions import nested_literal

# The standard wording of some short public licences and licence headers.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies."""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
{} Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
{} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_ENDORSEMENT = """
{} Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
For more information, please refer to <http://unlicense.org/>
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# In long licences, the text after this line only explains how to apply them and is often omitted.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# Older GNU licences include the Free Software Foundation's address, which has changed over time.
_FSF_ADDRESS = r"51 Franklin Street, Fifth Floor, Boston, MA +02110-1301 +USA"
_OTHER_FSF_ADDRESSES = [
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
]

# Aliases used in notices, keyed by SPDX identifier. GNU and Creative Commons aliases are built below.
_LICENSE_ALIASES = {
    "0BSD": ["Zero-Clause BSD License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache License v2.0",
    ],
    "BSD-2-Clause": ["2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "New BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": [],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
}
_GNU_LICENSES = [
    ("GPL", "General", "2.0"),
    ("GPL", "General", "3.0"),
    ("LGPL", "Lesser General", "2.1"),
    ("LGPL", "Lesser General", "3.0"),
    ("AGPL", "Affero General", "3.0"),
]
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ["BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"]
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# The parts of a notice: "This work is licensed under the ...".
_NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
]
_NOTICE_VERBS = ["licensed", "released", "distributed", "available"]
_NOTICE_PREPOSITIONS = ["under", "under a", "under the", "under the terms of the"]


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the default entries as ``license`` and ``text`` columns. Add your own with a union."""

    def to_dataframe(entries: list[tuple[str, str]]) -> DataFrame:
        records = [
            {"license": license_id, "text": text} for license_id, text in entries
        ]
        rows = nested_literal(records, "array<struct<license:string,text:string>>")
        return spark.range(1, numPartitions=1).select(inline(rows))

    aliases = _names()
    texts = [
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
        *_load_full_license_texts(),
    ]
    for license_id, text in _build_license_texts():
        titles = [
            "",
            *aliases[license_id],
            *(f"The {title}" for title in aliases[license_id]),
        ]
        texts += [(license_id, title + text) for title in titles]
    prefixes = ["SPDX-License-Identifier:", "License:"]
    prefixes += [
        f"{subject} {verb} {preposition}"
        for subject in _NOTICE_SUBJECTS
        for verb in _NOTICE_VERBS
        for preposition in _NOTICE_PREPOSITIONS
    ]
    notices = (
        to_dataframe(
            [
                (license_id, title)
                for license_id, titles in aliases.items()
                for title in titles
            ]
        )
        .withColumn("opening", explode(nested_literal(prefixes, "array<string>")))
        .select("license", concat_ws(" ", "opening", "text"))
    )
    return to_dataframe(texts).union(notices)


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of SPDX-style ``<license>.txt`` files as ``license`` and ``text`` columns."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    # File names are URI-encoded, so escape literal plus signs to avoid decoding them as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return files.select(regexp_replace(file_name, r"\.txt$", ""), "value").toDF(
        "license", "text"
    )


def _build_license_texts() -> list[tuple[str, str]]:
    texts = [
        ("0BSD", _ISC_GRANT + _ISC_DISCLAIMER),
        ("Apache-2.0", _APACHE_HEADER),
        ("ISC", _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER),
        ("MIT", _MIT),
        ("MPL-2.0", _MOZILLA_HEADER),
        ("Unlicense", _UNLICENSE),
    ]
    for license_id, endorsement in (
        ("BSD-2-Clause", ""),
        ("BSD-3-Clause", _BSD_ENDORSEMENT),
    ):
        template = _BSD_CONDITIONS + endorsement + _BSD_DISCLAIMER
        texts += [(license_id, template.format(*bullets)) for bullets in ("123", "***")]
    return texts


def _load_full_license_texts() -> list[tuple[str, str]]:
    """Load the licences in ``license_texts``, which already have titles, with common variants."""
    files = resources.files(__package__).joinpath("license_texts").iterdir()
    full_texts = {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".txt")
    }
    # LGPL-3.0 supplements GPL-3.0, and is also published with the GPL text appended.
    texts = {("LGPL-3.0", full_texts["LGPL-3.0"] + full_texts["GPL-3.0"])}
    for license_id, text in full_texts.items():
        for variant in text, *(
            re.sub(_FSF_ADDRESS, address, text) for address in _OTHER_FSF_ADDRESSES
        ):
            terms, end_marker, _ = variant.partition(_END_OF_TERMS)
            texts |= {
                (license_id, variant),
                (license_id, terms + end_marker),
                (license_id, terms),
            }
    return sorted(texts)


def _names() -> dict[str, list[str]]:
    aliases = dict(_LICENSE_ALIASES)
    for abbreviation, kind, version in _GNU_LICENSES:
        aliases[f"{abbreviation}-{version}"] = [
            f"{title} {version_prefix} {version_number}"
            for title in (
                abbreviation,
                f"GNU {abbreviation}",
                f"GNU {kind} Public License",
            )
            for version_prefix in ("v", "version")
            for version_number in (version, version.removesuffix(".0"))
        ]
    for terms in _CC_LICENSES:
        for version, jurisdiction in _CC_VERSIONS.items():
            full_name = " ".join(
                ["Creative Commons", *map(_CC_TERMS.get, terms.split("-"))]
            )
            suffixes = ["", "License", jurisdiction, f"{jurisdiction} License"]
            aliases[f"CC-{terms}-{version}"] = [
                f"{full_name} {version} {suffix}" for suffix in suffixes
            ]
    return {
        license_id: [license_id, f"{license_id} License", *names]
        for license_id, names in aliases.items()
    }
