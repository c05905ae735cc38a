"""Known licences by digest: whole texts and whole lines against canonical forms.

A text is brought to a canonical form (lower case, copyright statements removed,
equivalent spellings unified, punctuation and white space reduced to single
blanks) and its digest is looked up by an equi-join.  Only a text that says the
same as a known one matches, whatever its typography or copyright holder.  The
same lookup runs on every line, which finds notices inside longer texts.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.staging import stored

#: Licence names and their texts or usual notices.
PERMISSION = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
              "is hereby granted")
AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
         "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
         "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
         "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
         "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")
KNOWN = (
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", f"ISC License\n{PERMISSION}, provided that the above copyright notice and this permission notice appear in all copies.\n{AS_IS}"),
    ("0BSD", f"Zero-Clause BSD\n{PERMISSION}.\n{AS_IS}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
)
#: Spellings and phrases that mean the same in a licence.
EQUIVALENT = (
    ("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
    ("organisation", "organization"), ("merchantibility", "merchantability"), ("creative commons", "cc"),
    ("released under", "licensed under"), ("distributed under", "licensed under"),
    ("this work is licensed", "licensed"), ("this software is licensed", "licensed"),
    ("the terms of the", "the"), ("v(?=[0-9])", "version "), ("copyright owner", "copyright holder"),
    ("neither the name of .{1,100}? nor the names of (?:its|any|other) contributor",
     "neither the name of the copyright holder nor the names of its contributor"),
)


#: Finds out whether a text holds any of these spellings; few do, and the others need no rewriting.
ANY_SPELLING = rf"\b(?:{'|'.join(spelling for spelling, _ in EQUIVALENT)})"


#: A copyright statement at the start of a line: the word or sign with a sign, a year, a blank to fill in or a
#: holder's name.  A licence's own sentences hold the word too, and any of them may begin a line.
STATEMENT = (
    r"(?m)^[^\p{L}\n]*?(?:(?:"
    r"©|(?i:copyright|\(c\))[^\p{L}\n]*(?:[0-9]{4}|©)|(?i:copyright\s*(?:\(c\)|[<\[{]))|\([cC]\)\s+\p{Lu}\S*\s+\p{Lu}"
    r"|(?i:copyright(?:\s+by)?)[ \t]+(?!(?i:(?:holder|owner|notice|licen[cs]e|law|act|treaty|and|or)s?\b))\p{Lu})"
    # The statement about the licence document itself belongs to its text.
    r"(?!(?s:.{0,200}?)Everyone\s+is\s+permitted\s+to\s+copy)"
    # So does the model of a statement in its closing instructions.
    r"(?!\s*<?year>?\s+<?name\s+of\s+author)"
    r"(?:(?:(?!\n\s*\n)(?s:.)){0,200}?(?i:all\s+rights\s+reserved)[ .]*|[^\n]*)"
    r"|(?i:all\s+rights\s+reserved)[ .]*)")


def plain_words(text: Column) -> Column:
    """Words in lower case, one blank apart, without copyright statements."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, STATEMENT, " ")), r"[^\p{L}\p{N}]+", " "))


def unified(plain: Column) -> Column:
    """Equivalent spellings brought to one."""
    for spelling, usual in EQUIVALENT:
        plain = F.regexp_replace(plain, rf"\b{spelling}" + ("" if spelling.endswith(")") else r"(?=s?\b)"), usual)
    return plain


def with_digest(texts: DataFrame, text: str) -> DataFrame:
    """``texts`` with the column ``digest`` of the canonical form of ``text``."""
    plain = texts.withColumn("_plain", plain_words(F.col(text)))
    known = F.when(F.col("_plain").rlike(ANY_SPELLING), unified(F.col("_plain"))).otherwise(F.col("_plain"))
    return plain.withColumn("digest", F.sha2(known, 256)).drop("_plain")


def full_texts() -> list[tuple[str, str]]:
    """Licence names and whole texts from ``license_texts/<name>/``, also without title or closing instructions."""
    out = []
    for folder in files(__package__).joinpath("license_texts").iterdir():
        for file in folder.iterdir():
            text = file.read_text(encoding="utf-8").strip()
            terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
            for form in {text, terms + end}:
                out += [(folder.name, said) for said in (form, form.partition("\n\n")[2]) if said]
    return out


def known_licenses(spark: SparkSession, known=None) -> DataFrame:
    """``license, digest`` for (name, text) pairs; by default the usual notices and all full texts."""
    known = [*KNOWN, *full_texts()] if known is None else known
    texts = spark.createDataFrame(list(known), "license string, text string")
    return with_digest(texts, "text").select("license", "digest").distinct()


def license_matches(docs: DataFrame, known: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, part, line, license``: each known licence that a text is, or holds as a line.

    ``part`` is ``text`` (line 0) or ``line`` (numbered from 1).  Null and empty
    texts and lines match nothing; repeated rows give repeated results.  The
    known digests are a stored table, so the join is by broadcast only when
    they are small; otherwise repeated lines are split by the join itself.
    """
    whole = F.array(F.struct(F.lit(0).alias("line"), F.col(text).alias("said")))
    lines = F.transform(F.split(F.col(text), "\\r?\\n"), lambda x, i: F.struct((i + 1).alias("line"), x.alias("said")))
    parts = docs.where(F.col(text).isNotNull()).select(
        F.col(id), F.explode(F.when(F.size(lines) > 1, F.concat(whole, lines)).otherwise(whole)).alias("part"))
    said = with_digest(parts.select(id, "part.line", "part.said"), "said")
    return said.join(stored(known, "licenses"), "digest").select(
        id, F.when(F.col("line") == 0, "text").otherwise("line").alias("part"), "line", "license")
