"""Personal data in whole texts: e-mail and IP addresses, card and phone numbers.

Identifiers are looked for twice: in the text as it stands, and in a
normalised form in which disguises are undone (look-alike characters, invisible
characters, spelled digits, "at" and "dot").  Each rewriting rule keeps, for
every character it writes, the source characters it stands for, so a find in
the normalised text is reported at its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
ANY_IP = re.compile(r"\.[0-9]++\.[0-9]++\.[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?+[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic, then Greek letters, and the Latin letters they look like.
LOOK_ALIKE = "аеорсухіјѕԁһАВЕКМНОРСТУХІЈЅ" + "ονρυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
LATIN = "aeopcyxijsdhABEKMHOPCTYXIJS" + "ovpuxABEZHIKMNOPTYX"
DASHES = "\u2010\u2011\u2012\u2013\u2014\u2212"
INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]+")
DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
          "eight": "8", "nine": "9"}
DIGIT = f"(?:{'|'.join(DIGITS)})"
SPELLED = re.compile(rf"(?<![a-z]){DIGIT}(?:[ -]?{DIGIT})+(?![a-z])|(?<=[0-9][ -]){DIGIT}(?=[ -][0-9])"
                     rf"|(?<=\sdot\s){DIGIT}(?![a-z])|(?<![a-z]){DIGIT}(?=\sdot\s)", re.I)
PLUS = re.compile(r"(?<![a-z])plus ?(?=[0-9])", re.I)
#: Ends of a domain, without which a bare "at" or "dot" stays a word.
DOMAIN_END = "(?:com|org|net|edu|gov|info|io|co|de|fr|es|uk|eu|us)"
AT = re.compile(r"\s?[\[({<]\s?(?:at|@)\s?[\])}>]\s?"
                rf"|(?<=[a-z0-9])\sat\s(?=[a-z0-9-]+(?:\sdot\s[a-z0-9-]+)*\sdot\s{DOMAIN_END}\b)", re.I)
DOT = re.compile(r"\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?|(?<=[a-z0-9])\sdot\s(?=[a-z0-9])", re.I)
#: Whatever one of these rules could rewrite, in the syntax of Arrow's regular expressions.
BLANK = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"
HINT = (rf"(?i:{DIGIT}[ -]?{DIGIT}|[0-9][ -]{DIGIT}[ -][0-9]|plus ?[0-9]|{BLANK}dot{BLANK}"
        rf"|[\[({{<]{BLANK}?(?:at|@|dot|\.){BLANK}?[\])}}>])|[{INVISIBLE.pattern[1:-2]}]")


@cache
def homoglyphs() -> dict[int, str]:
    """Characters read as one ASCII character: compatibility forms, decimal digits, look-alikes."""
    out = {}
    for i in range(0x80, 0x1FC00):
        c = chr(i)
        plain = unicodedata.normalize("NFKC", c)
        if len(plain) == 1 and "\x20" <= plain < "\x7f":
            out[i] = plain
        elif (digit := unicodedata.decimal(c, None)) is not None:
            out[i] = str(digit)
    return out | dict(zip(map(ord, LOOK_ALIKE), LATIN)) | dict.fromkeys(map(ord, DASHES), "-")


@cache
def _any_disguise() -> str:
    return HINT + "|[" + "".join(rf"\x{{{i:x}}}" for i in homoglyphs()) + "]"


def maybe_disguised(texts: pa.Array) -> list[bool | None]:
    """Which texts hold anything that a rewriting rule changes; the others need no second search."""
    return pc.match_substring_regex(texts, _any_disguise()).to_pylist()


def _luhn(digits: str) -> bool:
    back = [int(d) for d in reversed(digits)]
    return (sum(back[::2]) + sum(d * 2 - 9 * (d > 4) for d in back[1::2])) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            out.append((start, end))
        at = text.find("@", max(at + 1, end))
    return out


def _only_digits(s: str) -> str:
    return re.sub(r"[^0-9]", "", s)


def identifiers(text: str) -> dict[str, list[tuple[int, int]]]:
    """Valid identifiers of each kind, leftmost first, as (start, end) in code points."""
    def valid(pattern, test):
        return [m.span() for m in pattern.finditer(text) if test(m[0])]
    return {
        "email": _emails(text),
        "ip": valid(IP, lambda s: all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in s.split(".")))
        if ANY_IP.search(text) else [],
        "card": valid(CARD, lambda s: 13 <= len(d := _only_digits(s)) <= 19 and _luhn(d)),
        "phone": valid(PHONE, lambda s: 9 <= len(_only_digits(s)) <= 15) if "+" in text else [],
    }


class Rewritten:
    """A text under rewriting; ``first`` and ``last`` hold each character's span in the source."""

    def __init__(self, text: str):
        self.text, self.first = text, np.arange(len(text))
        self.last = self.first + 1

    def apply(self, pattern: re.Pattern, write) -> None:
        text, first, last, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = write(m[0])
            text += self.text[at:m.start()], new
            first += self.first[at:m.start()], np.full(len(new), self.first[m.start()])
            last += self.last[at:m.start()], np.full(len(new), self.last[m.end() - 1])
            at = m.end()
        if text:
            self.text = "".join(text) + self.text[at:]
            self.first = np.concatenate([*first, self.first[at:]])
            self.last = np.concatenate([*last, self.last[at:]])


def _to_digits(spelled: str) -> str:
    return re.sub(DIGIT, lambda m: DIGITS[m[0].lower()], spelled, flags=re.I).replace(" ", "").replace("-", "")


def disguised(text: str, base: dict[str, list[tuple[int, int]]]) -> dict[str, list[tuple[int, int]]]:
    """Identifiers that show only once disguises are undone, at their place in ``text``.

    One that ``base`` spans cover is left out; one that they hold a part of is not.
    """
    form = Rewritten(text if text.isascii() else text.translate(homoglyphs()))
    for pattern, write in ((INVISIBLE, lambda s: ""), (SPELLED, _to_digits), (PLUS, lambda s: "+"),
                           (AT, lambda s: "@"), (DOT, lambda s: ".")):
        form.apply(pattern, write)
    if form.text == text:
        return {}
    out = {}
    for kind, spans in identifiers(form.text).items():
        placed = [(int(form.first[a]), int(form.last[b - 1]), form.text[a:b]) for a, b in spans]
        out[kind] = [(a, b) for a, b, s in placed
                     if text[a:b] != s and sum(max(0, min(b, y) - max(a, x)) for x, y in base[kind]) < b - a]
    return out


SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("disguised", pa.bool_())]))


def _spans(text: str | None, hinted: bool | None) -> list[tuple[str, int, int, bool]]:
    if not text:
        return []
    base = identifiers(text)
    more = disguised(text, base) if hinted else {}
    return [(k, *span, extra) for k in KINDS
            for span, extra in sorted([(s, False) for s in base[k]] + [(s, True) for s in more.get(k, [])])]


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id and ``spans``, by kind and then by place.

    Places count code points, the end exclusive.  A null or empty text has no
    spans; a null id stays null; repeated rows give repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            found = [[dict(zip(("kind", "start", "end", "disguised"), s)) for s in _spans(x.as_py(), hinted)]
                     for x, hinted in zip(texts, maybe_disguised(texts))]
            yield pa.record_batch([batch.column(0), pa.array(found, _ARROW_SPANS)], ["id", "spans"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id), F.col(text)).mapInArrow(run, f"id {kind}, spans {SPANS}").withColumnRenamed("id", id)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
