"""Licences of files, from notices in their text or from the nearest directory above.

Whole licence files, and the comments that files begin with, are compared with full
licence texts and standard headers by the cosine of sparse TF-IDF vectors.  Where none is
close, single lines that speak of licences are compared with short templates.  A file without a notice takes the licence of the licence file in the
closest directory on its path.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.llm.storage import stored

#: Notices by SPDX identifier, as projects commonly word them.
TEMPLATES = {
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0, Creative Commons Attribution.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Released into the public domain under CC0 1.0.",
    "GPL-2.0": "Licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "Licensed under the GNU General Public License, version 3.",
    "ISC": "Released under the ISC License.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0.",
    "Proprietary": "Copyright. All rights reserved.",
}
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""
#: Standard headers of source files; short licences stand there in full.
HEADERS = {
    "AGPL-3.0": GNU_HEADER.format(name="GNU Affero General Public License", version=3),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "GPL-2.0": GNU_HEADER.format(name="GNU General Public License", version=2),
    "GPL-3.0": GNU_HEADER.format(name="GNU General Public License", version=3),
    "LGPL-2.1": GNU_HEADER.format(name="GNU Lesser General Public License", version="2.1"),
    "LGPL-3.0": GNU_HEADER.format(name="GNU Lesser General Public License", version=3),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
#: What the Affero licence adds to version 3 of the general one.
AFFERO = """GNU AFFERO GENERAL PUBLIC LICENSE. Remote Network Interaction. If you modify the Program, your modified version
must prominently offer all users interacting with it remotely through a computer network an opportunity to receive the
Corresponding Source from a network server at no charge, through some standard or customary means."""
#: Likeness from which a whole text counts as a licence.
WHOLE = 0.8
NOTICE = r"(?i)licen[sc]e|copyright|all rights reserved|public domain"
#: Names of files that speak for their directory.
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)(\.[a-z]+)?$"


def full_texts() -> list[tuple[str, str]]:
    """Licences with their full texts and standard headers."""
    texts = {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    return [*texts.items(), ("AGPL-3.0", texts["GPL-3.0"] + AFFERO), *HEADERS.items()]


def header(text: Column) -> Column:
    """The comment that a text begins with, or an empty text."""
    lines, start = F.split(text, "\n"), F.ltrim(text)
    code = F.array_position(F.transform(lines, lambda x: ~x.rlike(r"^\s*(#|//|--|;|%|$)")), True).cast("int")
    return F.when(start.startswith("/*"), F.substring_index(start, "*/", 1)).when(start.startswith("<!--"), F.substring_index(start, "-->", 1)) \
        .otherwise(F.array_join(F.slice(lines, F.lit(1), F.when(code > 0, code - 1).otherwise(F.size(lines))), "\n"))


def vectors(lines: DataFrame, key: str) -> DataFrame:
    """Distinct lower-case terms of each line."""
    words = F.regexp_extract_all(F.lower("line"), F.lit(r"([a-z0-9]+(?:[.-][a-z0-9]+)*)"), 1)
    return lines.select(key, F.explode(F.array_distinct(words)).alias("term"))


def match_notices(lines: DataFrame, known_texts: list[tuple[str, str]], least: float) -> DataFrame:
    """``line, license, score`` of the best template for each distinct line, where it scores ``least``."""
    spark = lines.sparkSession
    lines = stored(lines.select("line").distinct(), "notices")
    names = spark.createDataFrame([(i, *t) for i, t in enumerate(known_texts)], "template int, license string, line string")
    templates = vectors(names, "template")
    terms = vectors(lines, "line")
    total = lines.count() + len(known_texts)
    weight = (F.log(F.lit(total + 1) / (F.count("*") + 1)) + 1).alias("weight")
    weights = terms.select("term").unionAll(templates.select("term")).groupBy("term").agg(weight)
    size = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    weighed = terms.join(weights, "term")
    known = templates.join(weights, "term")
    shared = weighed.join(known.select("template", "term"), "term").groupBy("line", "template").agg(F.sum(F.col("weight") * F.col("weight")).alias("dot"))
    scored = shared.join(weighed.groupBy("line").agg(size.alias("a")), "line").join(known.groupBy("template").agg(size.alias("b")), "template").join(names.select("template", "license"), "template") \
        .withColumn("score", F.col("dot") / (F.col("a") * F.col("b"))).where(F.col("score") >= least)
    return scored.groupBy("line").agg(F.max_by("license", F.struct("score", "license")).alias("license"), F.max("score").alias("score"))


def scan_licenses(files: DataFrame, least: float = 0.6) -> DataFrame:
    """``doc_id, path, license, score, found_in`` for every file (columns doc_id, path, text).

    A whole licence file or leading comment that is a known text counts before single lines.
    ``found_in`` is the path the licence comes from: the file's own, that of a licence
    file above it, or null where neither has one.  Of several notices the best scored
    counts.  A null path inherits nothing; a null text has no notice.
    """
    speaking = files.where(F.col("text").rlike(NOTICE))
    whole = F.when(F.col("path").rlike(LICENCE_FILE), F.col("text")).otherwise(header(F.col("text")))
    blocks = stored(speaking.select("doc_id", "path", whole.alias("line")).where(F.col("line").rlike(NOTICE)), "notice-blocks")
    notices = speaking.select("doc_id", "path", F.explode(F.split("text", "\n")).alias("line")) \
        .select("doc_id", "path", F.trim("line").alias("line")).where(F.col("line").rlike(NOTICE))
    notices = stored(notices, "notice-lines")
    best = F.max(F.struct("score", "license")).alias("own")
    found = [texts.join(match_notices(texts, known, bar), "line").groupBy("doc_id", "path").agg(best).withColumn("whole", F.lit(is_whole))
             for texts, known, bar, is_whole in ((blocks, full_texts(), max(least, WHOLE), True), (notices, list(TEMPLATES.items()), least, False))]
    own = stored(found[0].union(found[1]).groupBy("doc_id", "path").agg(F.max_by("own", "whole").alias("own")), "own-licenses")

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    speaking = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("folder")) \
        .agg(F.max_by(F.struct("own", "path"), F.struct("own.score", "path")).alias("above"))
    parts = F.split(folder, "/")
    depths = F.sequence(F.lit(0), F.size(parts))
    ancestors = files.where("path is not null").select("doc_id", F.explode(depths).alias("depth"), parts.alias("parts")) \
        .select("doc_id", "depth", F.array_join(F.slice("parts", F.lit(1), F.col("depth")), "/").alias("folder"))
    inherited = ancestors.join(speaking, "folder").groupBy("doc_id").agg(F.max_by("above", "depth").alias("above"))
    result = files.select("doc_id", "path").join(own.select("doc_id", "own"), "doc_id", "left").join(inherited, "doc_id", "left")
    chosen = F.coalesce("own", "above.own")
    return result.select("doc_id", "path", chosen["license"].alias("license"), chosen["score"].alias("score"),
                         F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("above.path")).alias("found_in"))
