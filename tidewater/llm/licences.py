"""Licence texts in documents: canonical digests, looked up in a table of known licences."""

from __future__ import annotations

import re
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
_BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""



def long_texts() -> list[tuple[str, str]]:
    """The texts in the folder `licence_texts`, whose files bear SPDX identifiers, in the forms in which they are passed on.

    These are the whole text, the same with the year filled in, and the terms without the advice behind them.
    """
    found = []
    for file in sorted(resources.files("tidewater.llm").joinpath("licence_texts").iterdir(), key=lambda file: file.name):
        text = file.read_text(encoding="utf-8")
        terms = re.match(r"(?s).*?END OF TERMS AND CONDITIONS", text)
        forms = (text, re.sub(r"\[yyyy\]|<year>|19yy", "2000", text), terms[0] if terms else text)
        found += [(file.name.removesuffix(".txt"), form) for form in dict.fromkeys(forms)]
    return found


#: Public licence texts and notices by their SPDX identifiers.
KNOWN_LICENCES = (
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""),
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("BSD-3-Clause", _BSD + _BSD_THIRD + _BSD_END),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the
following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product documentation would be
appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software. 3. This notice may not be removed or altered from any source
distribution."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    *long_texts(),
)

#: Spellings that mean the same, as in the SPDX matching guidelines.
EQUIVALENT = (
    ("license", "licence"), ("licensed", "licenced"), ("sublicense", "sublicence"), ("copyright holder", "copyright owner"),
    ("copyright holders", "copyright owners"), ("acknowledgment", "acknowledgement"), ("favor", "favour"),
    ("noninfringement", "non infringement"), ("http", "https"), ("version", "v"),
)

#: A line that names who holds the copyright (by a sign, a year or a place for one), or only the licence's title.
_OWNER_LINE = (
    r"(?im)^[\s*/#;-]*(?:copyright\s*(?:\(c\)|©)[^\n]*|©[^\n]*"
    r"|(?:copyright|\(c\))[^\n]*(?:\d{4}|[\[<{](?:year|yyyy)[\]>}])[^\n]*|all rights reserved\.?|(?:the )?(?:mit|isc|zlib|bsd [23]-clause)"
    r" licen[sc]e(?: \((?:mit|isc)\))?)\s*$"
)


def canonical(text: Column) -> Column:
    """A text without copyright lines, case, punctuation and differences of spelling: words with one blank between."""
    words = F.regexp_replace(F.lower(F.regexp_replace(text, _OWNER_LINE, " ")), r"[^\p{L}\p{N}]+", " ")
    spelt = reduce(lambda one, pair: F.regexp_replace(one, rf"\b{pair[1]}\b", pair[0]), EQUIVALENT, words)
    return F.trim(F.when(words.rlike("licen|copyright|software"), spelt).otherwise(words))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_digests(docs: DataFrame, licences: tuple[tuple[str, str], ...]) -> DataFrame:
    """One row per digest of a known text: a table as small as the list."""
    listed = docs.sparkSession.createDataFrame(list(licences), "licence string, body string")
    return listed.groupBy(digest(F.col("body")).alias("digest")).agg(F.min("licence").alias("licence"))


def find_licences(
    docs: DataFrame, licences: tuple[tuple[str, str], ...] = KNOWN_LICENCES, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Which known licence each document is, and which licence notices stand in it as lines of their own.

    Returns for every document row its id, `digest` (of its whole canonical text), `licence` (the
    known text that the document equals, or null) and `notices` (the sorted distinct licences that
    single lines state). Whole texts are joined with the known ones by their digests, in one pass; no
    text is shuffled.

    Case, punctuation, white space, copyright lines and equivalent spellings make no difference. A null
    text counts as empty; empty texts share a digest and are no licence. Repeated rows are judged alike.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    known = known_digests(docs, licences)  # as many rows as texts are listed, so it can always be broadcast
    by_digest = F.create_map(*[F.lit(x) for row in known.collect() for x in row])
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"(?i)licen[sc]|copyright|mozilla"))
    stated = F.filter(F.transform(lines, lambda line: by_digest[digest(line)]), lambda x: x.isNotNull())
    rows = docs.select(F.col(id_column), digest(text).alias("digest"), F.array_sort(F.array_distinct(stated)).alias("notices"))
    return rows.join(F.broadcast(known), "digest", "left").select(id_column, "digest", "licence", "notices")
