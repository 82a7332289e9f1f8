"""Page, address, chat and licence operators on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import uuid
from importlib.resources import files

from tidings.llm import archive, chat, extraction, licences, urls


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c/", None), (4, "http://d/", ""), (None, "x", "<p>é</p>")]
    folder = str(tmp_path / uuid.uuid4().hex)
    archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in archive.read_archive(spark, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), None: ("revisit", 1)
    }
    for key, _, html in rows:
        body, row = (html or "").encode(), got[key]
        assert bytes(row.payload) == body and row.payload_bytes == len(body)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        head, _, block = bytes(row.record).partition(b"\r\n\r\n")
        length = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert len(block) == length + 4 and block.endswith(b"\r\n\r\n")
        assert block[:length].endswith(body if row.record_type == "response" else b"\r\n\r\n")
    assert spark.read.parquet(f"{folder}/payloads").count() == 2


PAGE = """<!doctype html><title>T</title><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div class="cookie-notice"><p>We use cookies, many of them, on this site.</p></div>
<div id=wrap><div class=story><h1>News &amp; more</h1><p>First  paragraph, with
commas, and <b>bold<br>text</b>.<p>Second one &lt;here&gt;, which is longer than the first, and has more to say.
<form><input><p>Sign up, please, now</p></form><script>"</p>"</script><ul><li>a point<li>another</ul></div>
<div class="side"><a href=1>Link, one</a> <a href=2>Link, two</a></div>
<section id="comments"><p>I disagree, strongly, with all of this, every word.</p></section></div>
<aside><p>Other, unrelated, text</p></aside><footer>&copy; us</footer>"""


def test_main_text():
    assert extraction.main_text(PAGE).split("\n") == [
        "News & more", "First paragraph, with commas, and bold text.",
        "Second one <here>, which is longer than the first, and has more to say.", "a point", "another",
    ]
    assert extraction.main_text("<article><h1>Only a title</h1></article>") == "Only a title"
    assert [extraction.main_text(x) for x in (None, "", "<nav>menu</nav>", "<p", "<!-- <p>x</p>")] == [""] * 5


def test_names_of_wrappers_do_not_cost_the_article():
    body = "<p>The first paragraph, which says a lot, of many things.</p><p>And the second, which says no less, of others.</p>" * 3
    want = extraction.main_text(f"<div>{body}</div>")
    assert want.count("\n") == 5
    side = "<div class='sidebar'><p>Something else, in short.</p></div>"
    for name in ("container has-sidebar", "paywall", "site comments-open"):
        assert extraction.main_text(f"<h1>Title</h1><div class='{name}'><div>{body}</div>{side}</div>") == want
    thread = f"<div id='comments'>{'<p>I disagree, strongly, with every word of it.</p>' * 20}</div>"
    assert extraction.main_text(f"<div class='has-sidebar'><div>{body}</div>{thread}</div>") == want


def test_parts_left_out_end_a_line_only_if_they_are_blocks():
    page = "<article><div>Intro text<{0}>x</{0}>more text</div></article>"
    assert extraction.main_text(page.format("aside")) == "Intro text\nmore text"
    assert extraction.main_text(page.format("button")) == "Intro text more text"


def test_title_beside_the_text():
    text = "<p>" + "A sentence, which says something. " * 10 + "</p>"
    page = f"<body><h1>The title</h1><div>{text * 3}</div></body>"
    assert extraction.main_text(page).split("\n")[0] == "The title"


def test_deeply_nested_page():
    assert extraction.main_text("<div>a" * 30_000).count("\n") == 29_999


def test_formulas_stay_in_their_paragraph():
    formula = "<math><mi>a</mi><mo>=</mo><mi>b</mi><annotation encoding='application/x-tex'>a=b</annotation></math>"
    assert extraction.main_text(f"<p>We know that {formula}, as said.</p>") == "We know that a=b, as said."


def test_extract_replaces_a_column(spark):
    df = spark.createDataFrame([(1, "<p>a, b</p>", "old"), (2, None, None)], "page_id long, html string, text string")
    assert [tuple(r) for r in extraction.extract(df).orderBy("page_id").collect()] == [(1, "<p>a, b</p>", "a, b"), (2, None, "")]
    assert extraction.extract(df.where("false")).count() == 0


def test_rules_for_addresses(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    want = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://example.net": ("example.net", "", None, None),
        "ftp://notexample.org/fr/#a": ("notexample.org", "/fr/", "org/fr/", "allow"),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    df = spark.createDataFrame([(u, "mine") for u in want], "url string, host string")
    got = {r.url: r for r in urls.judge(df, rules).collect()}
    for url, (host, path, rule, verdict) in want.items():
        row = got[url]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or verdict is None and row.verdict in ("allow", "block")


def test_letter_models_on_unseen_addresses(spark):
    """Sites named with other letters are told apart on addresses that no rule covers."""
    def name(letters, i):
        return "".join(letters[(i * k + k) % len(letters)] for k in range(1, 9))

    seen = [(f"http://{name('aeilmn', i)}.good.net/{i}",) for i in range(60)] + [(f"http://{name('kqwxyz', i)}.bad.net/{i}",) for i in range(60)]
    unseen = [(f"http://{name('aeilmn', i)}.some.com/",) for i in range(61, 90)] + [(f"http://{name('kqwxyz', i)}.some.com/",) for i in range(61, 90)]
    judged = urls.judge(spark.createDataFrame(seen + unseen, "url string"), {"good.net/": "allow", "bad.net/": "block"}, accepted_share=0.95)
    got = {r.url: r.verdict for r in judged.collect()}
    right = sum(got[u] == ("allow" if i < 29 else "block") for i, (u,) in enumerate(unseen))
    assert right >= 0.9 * len(unseen)


def test_chat_from_each_side(spark):
    rows = [(1, 2, "bo b", "Hi"), (1, 1, "ann", "Hello"), (1, 0, "system", "Be kind"), (1, 3, "ann", None), (2, 0, "system", "x"), (3, None, None, "?")]
    got = {(r.conv_id, r.speaker): r for r in chat.rotate(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {(1, "ann"), (1, "bo_b"), (3, "unknown")}
    ann = got[1, "ann"]
    assert ann.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=bo_b\nHi<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [ann.text[s.start : s.start + s.length] for s in ann.learnt] == ["Hello<|im_end|>", "<|im_end|>"]
    assert [got[1, "bo_b"].text[s.start : s.start + s.length] for s in got[1, "bo_b"].learnt] == ["Hi<|im_end|>"]


def test_parts_of_a_long_chat(spark):
    """Made-up turns: every part begins with the system turns so far, and the rest joins to the whole rendering."""
    who = ["system", "ann", "bo", "ann", "bo", "system", "ann", "é", "ann", "bo", "ann"]
    rows = [(conv, i, role, f"turn {i} é漢" * (i % 3)) for conv in (1, None) for i, role in enumerate(who)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    whole = {(r.conv_id, r.speaker): r.text for r in chat.rotate(df).collect()}
    parts = sorted(chat.rotate(df, part_turns=4).collect(), key=lambda r: r.part)
    assert len(whole) == 6 and len(parts) == 18
    joined = dict.fromkeys(whole, "")
    for r in parts:
        key = (r.conv_id, r.speaker)
        assert r.offset == len(joined[key])
        joined[key] += r.text[r.repeated :]
        assert r.text[: r.repeated].count("<|im_start|>system") == r.text[: r.repeated].count("<|im_start|>") == r.part
        assert r.turns == min(4, len(who) - 4 * r.part)
        for s in r.learnt:
            assert r.text[: s.start].endswith("<|im_start|>assistant\n") and r.text[s.start : s.start + s.length].endswith("<|im_end|>")
    assert joined == whole


def test_licences(spark):
    mit = "Copyright (c) 2020 Somebody\n\n" + licences.TEXTS["MIT"].lower().replace("sublicense", "sub-license").replace(",", " ")
    rows = [(1, mit), (2, mit + " more"), (3, "RELEASED under the MIT licence!"), (4, None), (5, "...")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.licence for r in licences.identify(df, licences.known_licences(spark)).collect()}
    assert got == {1: "MIT", 2: None, 3: "MIT", 4: None, 5: None}


def test_whole_licence_texts(spark):
    """One document per licence, opening like the published text, with a holder of its own."""
    rows = []
    for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause", "CC0-1.0"):
        rows.append((name, files("tidings.llm").joinpath("licence_texts", f"{name}.txt").read_text("utf-8")))
    bsd = """BSD 2-Clause License

Copyright (c) 2020, Somebody

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
%s
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
    third = "\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    rows += [("BSD-2-Clause", bsd % ""), ("BSD-3-Clause", (bsd % third).replace("2-Clause", "3-Clause"))]
    rows += [("Apache-2.0", rows[0][1].split("APPENDIX:")[0]), ("MIT", "MIT License\n\nCopyright (c) 2020 Somebody\n\n" + licences.TEXTS["MIT"])]
    df = spark.createDataFrame(rows, "name string, text string")
    got = licences.identify(df, licences.known_licences(spark)).select("name", "licence").collect()
    assert len(got) == len(rows) and all(r.licence == r.name for r in got), got
