"""Boilerplate lines, personal data, addresses and licences. All texts are made up for the tests."""

import re
import textwrap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import licenses, line_dedup, pii, url_filter


def test_lines_above_the_ratio_go_by_host(spark):
    rows = [("a", f"Menu\nown {i}\n\nMenu") for i in range(8)] + [("a", "only this"), ("a", None), ("b", "Menu\r\nx"),
            (None, "Menu\ny"), ("a", " Menu "), ("a", "")]
    docs = spark.createDataFrame([(i, h, t, 1) for i, (h, t) in enumerate(rows)], "doc_id long, source string, text string, n_lines int")
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_boilerplate(docs, ratio=0.5).collect()}
    assert found[0] == ("own 0\n", 4, 2)
    assert found[8] == ("only this", 1, 0) and found[9] == (None, 0, 0)
    assert found[10] == ("Menu\r\nx", 2, 0) and found[11] == ("Menu\ny", 2, 0)
    assert found[12] == ("", 1, 1) and found[13] == ("", 1, 0) and len(found) == len(rows)
    assert line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(d := re.sub(r"\D", "", s)) <= 19 and pii._luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub(r"\D", "", s)) <= 15),
}
ODD = ["a@b.c_x@d.e", "x@y@z.de", "..@a.b.", "@a.b c@d", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "1.2.3.256", "01.002.3.4", "12 34", "4111 1111 1111 1111",
       "4111-1111-1111-1111 5", "4111  1111 1111 1111", "+1 (017) 555-7713.", "+49 ++49 170 1234567 ", "+1 2 3 4 5 6 7 8 9 (", "é4111111111111111é",
       "in.34@mail7.example.com x", "", "9" * 30, "a" * 2000 + "@", "1." * 500]


@pytest.mark.parametrize("text", ODD)
def test_plain_identifiers_match_their_patterns(text):
    assert pii.identifiers(text) == {k: [m.span() for m in re.finditer(p, text) if ok(m[0])] for k, (p, ok) in PLAIN.items()}


@pytest.mark.parametrize("text, kind, shown", [
    ("write to jo.doe [at] mail (dot) example [dot] com now", "email", "jo.doe [at] mail (dot) example [dot] com"),
    ("write to jo at example dot com now", "email", "jo at example dot com"),
    ("jо@exаmple.com", "email", "jо@exаmple.com"),
    ("jo＠example．com", "email", "jo＠example．com"),
    ("j​o@exam​ple.com!", "email", "j​o@exam​ple.com"),
    ("host one nine two dot one six eight dot zero dot one up", "ip", "one nine two dot one six eight dot zero dot one"),
    ("card four one one one 1111 1111 1111 ok", "card", "four one one one 1111 1111 1111"),
    ("call plus 49 170 123 45 67.", "phone", "plus 49 170 123 45 67"),
    ("٤١١١ 1111 1111 1111", "card", "٤١١١ 1111 1111 1111"),
])
def test_disguises_are_placed_in_the_source(text, kind, shown):
    found = [(k, text[a:b]) for k, a, b, extra in pii._spans(text, True) if extra]
    assert (kind, shown) in found or [(k, s.strip()) for k, s in found] == [(kind, shown)]


def test_ordinary_prose_has_no_personal_data(spark):
    rows = [(1, "Look at the dot matrix; one two steps at a time, plus three."), (2, None), (None, "Größe – 12 m² – für 3 € (at) noon"), (3, "a@b.de")]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", pii.spans_text(F.col("spans")))
    assert sorted(map(tuple, found.collect()), key=str) == [(1, ""), (2, ""), (3, "email:0:6"), (None, "")]


def test_longest_rule_wins_and_blocks_reach_aliases(spark):
    urls = ["https://X.example.net/en/1?a", "http://x.example.net/de/1", "http://example.com/de/2", "http://example.com/fr/2", "http://other.org/fr/",
            "http://other.org/x", "http://free.info/1", "nothing", None, "http://net", "http://clean.info/#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame([(urls[1], urls[3]), (urls[3], urls[5]), (urls[4], urls[6]), (urls[6], urls[2])], "a string, b string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, links).collect()}
    assert found == {
        0: ("x.example.net", "/en/1", "example.net/en/", "allow"), 1: ("x.example.net", "/de/1", "net/", "block"),
        2: ("example.com", "/de/2", "example.com/de/", "block"), 3: ("example.com", "/fr/2", None, "block"),
        4: ("other.org", "/fr/", "org/fr/", "allow"), 5: ("other.org", "/x", None, "block"),
        6: ("free.info", "/1", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("net", "", None, "allow"), 10: ("clean.info", "/", None, "allow")}


def test_alias_links_are_read_from_markup(spark):
    html = ['<link href="http://a/1" rel="canonical">', "<META http-equiv=refresh content='0; URL=http://b/2'>", "<a href='http://c'>", None]
    pages = spark.createDataFrame([(f"http://p/{i}", h) for i, h in enumerate(html)], "url string, html string")
    assert sorted(map(tuple, url_filter.alias_links(pages).collect())) == [("http://p/0", "http://a/1"), ("http://p/1", "http://b/2")]


def test_licences_match_whatever_their_typography(spark):
    mit = licenses.KNOWN[0][1]
    texts = [mit.replace("MIT License\n", "The words\n"), "MIT LICENCE\n\nCopyright (c) 2020 Jo Doe\n" + mit.split("\n", 1)[1].replace('"', "''"),
             "Some text.\nDistributed under the terms of the MIT licence\nmore", "MIT", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.license_matches(docs, licenses.known_licenses(spark))
    assert sorted(map(tuple, found.collect())) == [(1, "text", 0, "MIT"), (2, "line", 2, "MIT")]


def wrapped(text: str, width: int) -> str:
    return "\n\n".join(textwrap.fill(p, width) for p in re.split(r"\n\s*\n", text))


def test_licences_match_however_their_lines_wrap(spark):
    known = {name: text for name, text in reversed(licenses.KNOWN[:3])}
    title = {name: text.partition("\n") for name, text in known.items()}
    holders = ["Copyright (c) 2020 Jo Doe", "© Jo Doe", "Copyright Jo Doe. All rights reserved.", "(c) 2019-2021 Jo Doe"]
    texts = [(name, width, wrapped(f"{head}\n\n{holders[width % 4]}\n\n{body}", width))
             for name, (head, _, body) in title.items() for width in range(50, 131)]
    docs = spark.createDataFrame([(f"{name} {width}", text) for name, width, text in texts], "doc_id string, text string")
    found = licenses.license_matches(docs, licenses.known_licenses(spark)).where("part = 'text'").collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((f"{name} {width}", name) for name, width, _ in texts)


def test_full_licences_match_from_their_text(spark):
    blanks = {"[yyyy] [name of copyright owner]": "2020 Jo Doe", "<year>, <holder>": "2020, Jo Doe", "name of the copyright holder nor": "name of Jo Doe nor"}
    texts = []
    for file in sorted(Path(licenses.__file__).with_name("license_texts").glob("*/*.txt")):
        said = file.read_text()
        for blank, name in blanks.items():
            said = said.replace(blank, name)
        said = said.strip()
        bare = re.split("(?<=END OF TERMS AND CONDITIONS)", said.partition("\n\n")[2])[0]
        texts += [(f"{file.parent.name} {file.stem} {width}", wrapped(t, width)) for width in (60, 71, 72, 79, 100, 120) for t in (said, bare)]
    docs = spark.createDataFrame(texts, "doc_id string, text string")
    found = licenses.license_matches(docs, licenses.known_licenses(spark)).where("part = 'text'").collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((id, id.split()[0]) for id, _ in texts)
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "BSD-3-Clause", "CC0-1.0", "CC-BY-SA-4.0"} == {r.license for r in found}


def test_lines_on_a_few_per_cent_of_a_large_site_go(spark):
    rows = [("large", f"own {i}" + "\nAbout us" * (i % 33 == 0)) for i in range(1000)] + [("small", f"own {i}" + "\nAbout us" * (i < 2)) for i in range(20)]
    found = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "source string, text string"))
    assert {r.source: r.n for r in found.groupBy("source").agg(F.sum("n_dropped").alias("n")).collect()} == {"large": 31, "small": 0}


@pytest.mark.parametrize("text, kind, plain, shown", [
    ("to jоe@example.com now", "email", "e@example.com", "jоe@example.com"),
    ("to joe@mail.exаmple.com now", "email", "joe@mail.ex", "joe@mail.exаmple.com"),
    ("call +49 170 1234 five six seven now", "phone", "+49 170 1234", "+49 170 1234 five six seven"),
])
def test_disguised_parts_beyond_a_plain_identifier_are_reported(text, kind, plain, shown):
    assert [(k, text[a:b], extra) for k, a, b, extra in pii._spans(text, True)] == sorted(
        [(kind, plain, False), (kind, shown, True)], key=lambda s: (text.index(s[1]), len(s[1])))
