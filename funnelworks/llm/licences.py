"""Licence scan by canonical digests.

Texts are brought into a canonical form in which copies of a licence agree:
copyright statements, titles and the names of parties go, letter case,
punctuation and white space are levelled, and spellings with the same meaning
are unified.  The digests of entire texts are then joined to those of known
licences.  Besides the whole document, each of its paragraphs and lines is
looked up as a text of its own, since notices usually stand inside other text.
Longer licences have several paragraphs: wherever one begins, as many
characters as it has are looked up too.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.frames import same_id, texts_of

#: Known notices and licence texts, by SPDX licence id.
LICENCES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
#: Licences whose full text is a file in ``licence_texts``, with the first and last words of their terms.  Copies differ
#: in what stands around the terms, such as addresses and advice on use.
FULL_TEXTS = (
    ("Apache-2.0", "1. Definitions.", "END OF TERMS AND CONDITIONS"),
    ("CC0-1.0", "Statement of Purpose", "this CC0 or use of the Work."),
    ("GPL-2.0-only", "0. This License applies", "END OF TERMS AND CONDITIONS"),
    ("GPL-3.0-only", "0. Definitions.", "END OF TERMS AND CONDITIONS"),
    ("LGPL-2.1-only", "0. This License Agreement applies", "END OF TERMS AND CONDITIONS"),
    ("LGPL-3.0-only", "0. Additional Definitions.", "permanent authorization for you to choose that version for the\nLibrary."),
    ("MPL-2.0", "1. Definitions", "Exhibit A - Source Code Form License Notice"),
)
#: Known texts of so many characters are also found inside a line or across paragraphs.
MIN_RUN = 100
#: Characters by which the beginning of such a text is found.
HEAD = 60
#: Spellings with the same meaning, and what they become.
SPELLINGS = (
    ("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
    ("favour", "favor"), ("honour", "honor"), ("organisation", "organization"), ("acknowledgement", "acknowledgment"),
    ("https", "http"), ("copyright owner", "copyright holder"), ("v2 0", "version 2 0"),
    ("1 redistributions", "redistributions"), ("2 redistributions", "redistributions"), ("3 neither", "neither"),
)
#: Titles above a licence, in canonical form.
TITLE = (
    r"^(?:the )?(?:(?:mit|isc|(?:new |modified |revised |simplified )?bsd(?: [23] clause)?(?: new or revised| simplified)?) license(?: mit| isc)?"
    r"|mozilla public license version 2 0|apache license version 2 0 january 2004(?: http www apache org licenses)?"
    r"(?: terms and conditions for use reproduction and distribution)?) (?=\S)"
)
#: Places at which licences name the parties.
PARTIES = r"\b(neither the name of|software is provided by|in no event shall) .{1,200}? (nor the names of|as is|be liable)\b"
#: A copyright mark and a year, a place for one, or another mark; then names up to the end of the sentence or line, or
#: to the first words of a notice.  A full stop after an initial, or before more names, ends no sentence.
COPYRIGHT = (
    r"(?:\bcopyright\b|\(c\)|©)[ \t:,]*+(?=[\[<({]?(?:\d{4}\b|yyyy\b|year\b)|copyright\b|\(c\)|©)"
    r"(?:(?!\b(?:released|licen[sc]ed|distributed|permission|redistribution|everyone is|this (?:work|program|software|file|library|source))\b)"
    r"(?:[^\r\n.]|\.(?![\s]|\z)|(?<=\b\p{L})\.|\.(?=[ \t]++(?:and\b|or\b|[&<(\[]))))*+"
    r"(?:[\s.]*+all rights reserved\b)?"
)


def canonical(text: Column) -> Column:
    """Canonical form of a text."""
    words = F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT, " "), r"[^\p{L}\p{N}]++", " "))
    for old, new in SPELLINGS:
        words = F.replace(words, F.lit(old), F.lit(new))
    return F.regexp_replace(F.regexp_replace(words, PARTIES, "$1 $2"), TITLE, "")


def licence_digests(known: DataFrame) -> DataFrame:
    """(digest, licence) of known texts (licence, text); a text without words is none."""
    texts = known.select(canonical(F.col("text")).alias("text"), "licence").where("text != ''")
    return texts.select(F.sha2("text", 256).alias("digest"), "licence").distinct()


def known_licences(docs: DataFrame) -> DataFrame:
    """The library's own table of known texts."""
    rows = list(LICENCES)
    for licence, first, last in FULL_TEXTS:
        text = files(__package__).joinpath("licence_texts", f"{licence}.txt").read_text("utf-8")
        start = text.index(first)
        rows += [(licence, text), (licence, text[start : text.index(last, start) + len(last)])]
    return docs.sparkSession.createDataFrame(rows, "licence string, text string")


def run_heads(known: DataFrame) -> DataFrame:
    """One row with the beginnings of the longer known texts and the number of characters that follow each."""
    texts = known.select(canonical(F.col("text")).alias("text")).where(F.length("text") >= MIN_RUN)
    head = F.struct(F.substring("text", 1, HEAD).alias("head"), (F.length("text") - HEAD).alias("rest"))
    return texts.select(F.collect_set(head).alias("heads"))


def runs(text: Column, heads: Column) -> Column:
    """Every part of a canonical text that begins like a known one and is as long."""
    # The look-ahead finds parts that overlap, too.
    pattern = lambda h: F.concat(F.lit(r"(?<!\S)(?=("), h["head"], F.lit(".{"), h["rest"].cast("string"), F.lit(r"})(?!\S))"))
    none = F.array().cast("array<string>")
    return F.flatten(F.transform(heads, lambda h: F.when(
        F.contains(text, h["head"]), F.regexp_extract_all(text, pattern(h), F.lit(1))
    ).otherwise(none)))


def scan_licences(docs: DataFrame, known: DataFrame | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Licences of each document: (doc_id, licences, whole_text).

    ``licences`` are the sorted ids of the known texts that the document, one
    of its paragraphs or one of its lines equals in canonical form, or that
    stand anywhere in it if they are longer than a notice; empty if none.
    ``whole_text`` tells that the entire document is one.  ``known`` (licence,
    text) is a reference table small enough for every executor; each document
    is searched for the beginning of each of its longer texts.  Rows that
    share an id share their licences.
    """
    known = known_licences(docs) if known is None else known
    digests = licence_digests(known)
    texts = texts_of(docs, id_column, text_column)
    line_end, blank_line = r"\r\n?|\n", r"(?:\r\n?|\n)[ \t]*+(?:\r\n?|\n)"
    parts = lambda border, rest="": F.when(
        F.regexp_like("text", F.lit(border)), F.split("text", border + rest)
    ).otherwise(F.array().cast("array<string>"))
    units = F.concat(parts(blank_line, r"\s*+"), parts(line_end))
    sha256 = lambda text: F.sha2(text, 256)
    # Digests are made before the rows are, so that no later filter on them repeats the work.
    digest = F.concat(
        F.array(sha256(F.col("whole"))), F.transform(units, lambda unit: sha256(canonical(unit))),
        F.transform(runs(F.col("whole"), F.col("heads")), sha256),
    )
    found = (
        texts.withColumn("whole", canonical(F.col("text"))).crossJoin(F.broadcast(run_heads(known)))
        .select("doc_id", F.posexplode(digest).alias("place", "digest"))
        .join(F.broadcast(digests), "digest")
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(F.array_sort(F.collect_set("licence")).alias("found"), F.bool_or(F.col("place") == 0).alias("whole"))
    )
    return texts.select("doc_id").join(found, same_id(F.col("doc_id"), F.col("found_id")), "left").select(
        "doc_id",
        F.coalesce("found", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("whole", F.lit(False)).alias("whole_text"),
    )
