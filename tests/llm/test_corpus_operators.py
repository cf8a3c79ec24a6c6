"""The corpus operators against plain Python on small tables. All texts here are made up for the tests."""

from __future__ import annotations

import json
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F
from headway.llm import (chats, components, contamination, licenses, lines, near_copies, pages, quality, shards,
                         token_files, tokens)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = [f"w{i}" for i in range(60)]
LONG = " ".join(f"t{i % 997}x{i}" for i in range(30_000))


def text(*changed: int, word: str = "new") -> str:
    return " ".join(f"{word}{i}" if i in changed else w for i, w in enumerate(BASE))


ROWS = [(1, text()), (2, text()), (3, text(5)), (4, text(5, 40)), (5, text(20, 21, 22, 41)), (6, None), (7, ""),
        (8, " \n\t"), (9, "two words"), (10, "Two WORDS"), (11, "É two"), (12, "é two"), (None, text()), (1, text()),
        (13, LONG), (14, LONG + " end")]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, repeated rows, and columns named like those of the results."""
    return spark.createDataFrame([(i, t, "a", i, "b") for i, t in ROWS],
                                 "doc_id long, text string, `row` string, n long, hash string")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def lower(t: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")


def shingles(t: str | None) -> frozenset:
    w = WORD.findall(lower(t))
    return frozenset(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))) if w else frozenset()


def test_near_copies_equal_brute_force(docs, no_docs):
    sets = [(i, shingles(t)) for i, t in ROWS]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and 100 * len(x & y) >= 75 * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    expected = Counter()
    for (i, s), g in zip(sets, group):
        ids = [j for (j, _), h in zip(sets, group) if h == g and j is not None]
        expected[i, len(s), min(ids)] += 1
    got = near_copies.group_near_copies(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == expected
    assert near_copies.group_near_copies(no_docs).count() == 0


def test_copies_publish_their_shingles_once(spark):
    docs = spark.createDataFrame([(i, text(i % 3)) for i in range(30)] + [(30, None)], "doc_id long, text string")
    sets = near_copies.distinct_sets(near_copies.describe_sets(docs))
    assert sorted(r.n for r in sets.collect()) == sorted(len(shingles(text(i))) for i in range(3))


def test_crowds_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "CROWD", 3)
    monkeypatch.setattr(near_copies, "BLOCK", 200)
    docs = spark.createDataFrame([(i, text(i + 5, word=f"v{i}")) for i in range(12)], "doc_id long, text string")
    assert {r.component_id for r in near_copies.group_near_copies(docs).collect()} == {0}


def test_components_of_chain_and_star(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)], "a long, b long")
    got = {r.id: r.component for r in components.components(links).collect()}
    assert got == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(30)}


def test_quality_counts_and_verdict(spark, docs, no_docs):
    junk = " ".join(f"{w.upper()}X!!" for w in BASE)
    prose = [(i, " ".join(f"some{chr(97 + (i * k) % 26)}word" for k in range(1, 50)) + "abc" * i) for i in range(20, 60)]
    rows = spark.createDataFrame(ROWS + [(15, "a b c d e f a b c d e\nx\nx\n \n"), (16, junk)] + prose,
                                 "doc_id long, text string")
    measured = rows.select("doc_id", "text", quality.measures(F.col("text")).alias("m"))
    for r in measured.collect():
        w = WORD.findall(r.text or "")
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        again = {j for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        full = [line for line in (r.text or "").split("\n") if WORD.search(line)]
        assert (r.m.n_words, r.m.word_chars, r.m.n_dup_lines, r.m.n_repeat_words) == (
            len(w), sum(map(len, w)), len(full) - len(set(full)), len(again))
    judged = {r.doc_id: r for r in quality.judge(measured, quality.fit_label_model(measured)).collect()}
    assert not judged[16].kept and not judged[6].kept and judged[6].base_failed
    empty = no_docs.select("doc_id", quality.measures(F.col("text")).alias("m"))
    assert quality.judge(empty, quality.fit_label_model(empty)).count() == 0


def test_line_dedup_exact_and_near(spark, docs, no_docs):
    line = "the quick brown fox jumps over the lazy dog"
    rows = [(1, f"{line}\nshort"), (2, f"  {line}\nshort\nown line of the second text"), (3, line.replace("fox", "fax") + "s"),
            (4, line.replace("fox", "cat")), (5, None), (6, f"{line}\n{line}")]
    got = {r.row.doc_id: r for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].clean_text == rows[0][1]
    assert got[2].clean_text == "own line of the second text"
    assert got[3].emptied and got[6].emptied and got[6].n_removed == 2
    assert got[4].clean_text == rows[3][1] and got[5].clean_text is None and not got[5].emptied
    assert lines.remove_repeated_lines(docs).count() == len(ROWS)
    assert lines.remove_repeated_lines(no_docs).count() == 0


def test_short_lines_go_only_if_equal(spark):
    rows = [(1, "Menu\nHome\n---"), (2, "Menu\n\n \nHome "), (3, "Menus\nHome\nown"), (4, "Menu\n\n---\nHome")]
    got = {r.row.doc_id: r for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].clean_text == rows[0][1] and got[3].clean_text == "Menus\nown"
    assert got[2].emptied and got[4].emptied and not got[3].emptied


def test_contamination_equals_direct_comparison(spark, docs, no_docs):
    items = [(1, " ".join(BASE[10:30])), (2, "TWO words"), (3, None), (4, " ".join(BASE[25:38])), (None, "é TWO")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.row.doc_id: r for r in contamination.measure_contamination(docs, benchmark).collect()}
    assert (got[1].n_hit, got[1]["items"], got[1].contaminated) == (28, ["1", "4"], True)
    assert [tuple(s) for s in got[1].spans] == [(10, 38)]
    assert (got[5].n_hit, got[5].contaminated) == (13, True)
    assert got[9].n_hit == got[10].n_hit == 2 and got[11].n_hit == 0
    assert (got[12].n_hit, got[12]["items"], got[12].contaminated) == (2, [], True)
    nameless = spark.createDataFrame([(None, text())], "item_id long, text string")
    hit = {r.row.doc_id: (r.n_hit, r["items"]) for r in contamination.measure_contamination(docs, nameless).collect()}
    assert (hit[1], hit[5], hit[9]) == ((60, []), (56, []), (0, []))
    assert (got[6].n_words, got[6].contaminated) == (0, False)
    assert contamination.measure_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert contamination.measure_contamination(no_docs, benchmark).count() == 0


def test_shards_are_even_and_slots_gapless(docs, no_docs):
    rows = shards.assign_shards(docs.where("doc_id < 13 or doc_id is null"), 3).collect()
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(ROWS) - 2 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    assert shards.assign_shards(no_docs, 3).count() == 0


@pytest.fixture(scope="module")
def ranks() -> bytes:
    """A small rank table: all bytes, then merges in the order in which they were made."""
    import base64
    merges = [b"th", b"in", b"the", b"aa", b" t", b" the", b"ing", b"aaa", b"aaaa", "é".encode()]
    return b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate([bytes([b]) for b in range(256)] + merges))


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while True:
        found = min(((ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks), default=None)
        if found is None:
            return [ranks[p] for p in parts]
        parts[found[1]:found[1] + 2] = [parts[found[1]] + parts[found[1] + 1]]


def test_prefix_encoder_equals_merging(ranks):
    encoder = tokens.PrefixEncoder(ranks)
    for piece in (b"thing", b" thein", b"aaaaaaaaaaa", b"taaathe", "éaé".encode(), b"xtheaing" * 9):
        assert encoder.encode(piece) == merged(piece, encoder.ranks)
    last = encoder.extend(b"thin", [])
    assert encoder.tokens_of(encoder.extend(b"thing", last)) == merged(b"thing", encoder.ranks)


def test_tokens_round_trip(docs, no_docs, ranks):
    coded = docs.select("text", tokens.encode(F.col("text"), ranks).alias("ids"))
    for r in coded.select("text", "ids", tokens.decode(F.col("ids"), ranks).alias("back")).collect():
        assert bytes(r.back).decode() == (r.text or "") and (r.ids == []) == (not r.text)
    assert no_docs.select(tokens.encode(F.col("text"), ranks)).count() == 0


def test_documents_of_token_files(spark, tmp_path):
    import numpy as np
    for name, ids in (("a", [5, 6, 0, 0, 7, 0, 8, 9]), ("b", [0]), ("c", []), ("d", [1] * 9 + [0])):
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    rows = token_files.count_document_tokens(spark, str(tmp_path), separator=0, block=3).collect()
    got = sorted((r.path[-1], r.document, r.start, r.n_tokens, r.closed) for r in rows)
    assert got == [("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 1, True), ("a", 3, 6, 2, False),
                   ("b", 0, 0, 0, True), ("d", 0, 0, 9, True)]


def test_visible_text_keeps_layout():
    source = """<title>no</title><p>One<p>Two <b>bold</b><br>x<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><th>Name<th>N
      <tr><td>long name<td>1</table><div hidden>no</div><i style="display:none">no</i><i class="hidden">yes</i> 1 &lt; 2"""
    assert pages.render(pages.build_tree(source)) == (
        "One\n\nTwo bold\nx\n\n- a\n- b\n  1. c\n\nName       N\nlong name  1\n\nyes 1 < 2")
    assert pages.render(pages.build_tree("<div>" * 5000 + "deep")) == "deep"


def test_only_hiding_attributes_hide():
    shown = ['style="overflow:hidden"', 'aria-hidden="true"', "aria-hidden=false", "data-hidden", 'title="a hidden b"',
             "style='backface-visibility: hidden'", 'data-style="display:none"', "class=hidden"]
    hiding = ["hidden", 'HIDDEN=""', 'class="a" hidden', 'style="color:red; display : none"', "style=visibility:hidden",
              "style='visibility:collapse !important;'"]
    for attributes in shown + hiding:
        page = pages.render(pages.build_tree(f"<div {attributes}><p>text</div>"))
        assert page == ("text" if attributes in shown else ""), attributes


@pytest.mark.parametrize("source, shown", [
    ("<table><tr><form><td>a<td>b</form></tr></table>", "a  b"),
    ("<table><tbody><td>a<td>b<tr><td>c</table>", "a  b\nc"),
    ("<table><td>a</td><td>b</td></table>end", "a  b\n\nend"),
    ("<table><tr>loose<td>a</td><b>bold</b><tr><td>b</table>", "loosebold\na\nb"),
    ("<table><tr><td>a<tbody><tr><td>b<thead><tr><td>c</table>", "a\nb\nc"),
    ("<table><tr><td>a<table><td>in</table><td>b</table>", "a\n\nin\n\nb"),
    ("<html><head><title>no</title><meta name=x><style>no</style>\n<p>text<div>more</div>", "text\n\nmore"),
    ("<head><script>no</script> just text <b>bold</b>", "just text bold"),
    ("<head><title>no</title></head><body>text</body>", "text"),
])
def test_text_outside_its_place_is_shown(source, shown):
    assert pages.render(pages.build_tree(source)) == shown


@pytest.mark.parametrize("source, shown", [
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g</table>", "a  b  c\n   d  e\nf  g"),
    ("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>", "a  b\n   c\n   d"),
    ("<table><tr><td colspan=2>ab<td>c<tr><td>d<td>e<td>f</table>", "ab     c\nd   e  f"),
    ("<table><tr><td>menu<td><p>One<p>Two<ul><li>x<li>y</ul><tr><td>end</table>", "menu\n\nOne\n\nTwo\n\n- x\n- y\n\nend"),
    ("<table><tr><td>k<td>" + "long " * 20 + "<td>x<tr><td>kk<td>v<td>y</table>", "k   " + "long " * 20 + " x\nkk  v  y"),
    ("<div style='visibility:hidden'>no<ul><li>no<li style='visibility: visible'>yes</ul></div>", "- yes"),
    ("<table style='visibility:hidden'><td>no<td style='visibility:visible'>yes</table>", "yes"),
    ("<div style='display:none'><p style='visibility:visible'>no</div>", ""),
])
def test_tables_keep_structure_and_visible_parts_show(source, shown):
    assert pages.render(pages.build_tree(source)).strip() == shown


def test_text_of_tables_grows_with_the_page():
    tall = "<table><tr><td>" + "x" * 50_000 + "<td>b" + "<tr><td>a<td>b" * 1000 + "</table>"
    spans = "<table><tr>" + f"<td>{'y' * 40}" * 500 + "<tr><td colspan=499><td>b" * 1000 + "</table>"
    nested = "<table><tr><td>ab<td>c<tr><td>" * 60 + "in" + "</table>" * 60
    for source in (tall, spans, nested):
        assert len(pages.render(pages.build_tree(source))) < 10 * len(source)


def test_visible_text_of_odd_pages(spark):
    sources = [None, "", "<", "<p>", "a\x00b", "<table>", "<td rowspan=9999 colspan=9999>x", "<p>one" * 20_000, "<b>same</b>", "<b>same</b>"]
    rows = spark.createDataFrame(list(enumerate(sources)), "n int, html string").select("n", pages.visible_text(F.col("html")).alias("t"))
    got = {r.n: r.t for r in rows.collect()}
    assert [got[i] for i in (0, 1, 3, 5, 6, 8, 9)] == [None, "", "", "", "x", "same", "same"]
    assert got[7].count("one") == 20_000 and rows.where("false").count() == 0


def test_licence_notices(spark, no_docs):
    rows = [(i, f"{' '.join(f'word{(i * j) % 89}' for j in range(1, 30))}") for i in range(60)]
    rows += [(100, "text before\nReleased under the MIT License."), (101, "Licensed under CC BY-NC 4.0."), (102, None), (103, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where("confirmed").collect()
    assert {(r.key_id, r.paragraph, r.family) for r in found} == {(100, 1, "mit"), (101, 0, "cc-by-nc-4.0")}
    assert licenses.find_licenses(no_docs).count() == 0


def test_wrapped_and_related_licence_notices(spark):
    gnu = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as"
           " published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    notices = {
        "gpl-2.0": gnu.format("program", ";", "General", "2"), "gpl-3.0": gnu.format("program", ":", "General", "3"),
        "lgpl-2.1": gnu.format("library", ";", "Lesser General", "2.1"), "agpl-3.0": gnu.format("program", ":", "Affero General", "3"),
        "mit": licenses.TEMPLATES["mit"][1], "isc": licenses.TEMPLATES["isc"][0],
        "bsd-2-clause": licenses.TEMPLATES["bsd-2-clause"][1], "bsd-3-clause": licenses.TEMPLATES["bsd-3-clause"][1]}
    rows = [(i, f"{' '.join(f'word{(i * j) % 89}' for j in range(1, 30))}") for i in range(60)]
    for i, notice in enumerate(notices.values()):
        wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(notice, 72))
        rows += [(100 + i, notice), (200 + i, f"/*\n * Copyright 2020 Some Body\n *\n{wrapped}\n */\nint main() {{ return 0; }}")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where("confirmed").collect()
    got = {(r.key_id, r.paragraph, r.family) for r in found if r.family != "bsd"}
    assert got == {(100 + i, 0, f) for i, f in enumerate(notices)} | {(200 + i, 3, f) for i, f in enumerate(notices)}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    messages = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", None)], "conv_id long, turn int, role string, text string")
    calls = spark.createDataFrame(
        [(1, 1, "c", "find", '{"n": 2, "q": "x"}', "b"), (1, 1, "b", "find", '{"q":1}', "a"), (1, 1, "a", "find", "[", "gone"),
         (1, 1, "x", "find", '{"q":"x"}', "y"), (1, 1, "y", "other", "{}", "x"), (1, 1, None, "find", "{}", None)],
        "conv_id long, turn int, call_id string, name string, arguments string, after_id string")
    results = spark.createDataFrame([(1, "c", "found"), (1, "b", None), (1, "lost", "?")], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("find", {"q": "string", "n": "number"}, ["q"])], "name string, parameters map<string,string>, required array<string>")
    rows = chats.format_chats(messages, calls, results, tools).collect()
    made = {r.call_id: r for r in rows if r.part == chats.CALL}
    assert made.pop(None).status == "unnamed"
    assert {k: (r.depth, r.status, r.problems) for k, r in made.items()} == {
        "a": (0, "invalid", ["no JSON object"]), "b": (1, "invalid", ["wrong: q"]), "c": (2, "ok", []),
        "x": (0, "circular", []), "y": (0, "circular", ["unknown tool"])}
    assert '{\\"n\\":2,\\"q\\":\\"x\\"}' in made["c"].json
    assert {r.call_id: r.status for r in rows if r.part == chats.RESULT} == {"b": "ok", "c": "ok", "lost": "unasked"}
    assert len(rows) == 11


def test_calls_with_repeated_or_missing_ids_all_stay(spark):
    # The turns are made up for the test.
    messages = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    calls = spark.createDataFrame(
        [(1, 1, "call_0", "a", "{}", None), (1, 3, "call_0", "b", "{}", "call_0"), (1, 5, "call_0", "c", "{}", None),
         (1, 7, None, "d", "{}", None), (1, 9, None, "d", "{}", None)],
        "conv_id long, turn int, call_id string, name string, arguments string, after_id string")
    results = spark.createDataFrame([(1, 1, "call_0", "z"), (1, 6, "call_0", "x"), (1, 6, "call_0", "y"), (1, 7, None, "d"),
                                     (1, 9, None, "d")], "conv_id long, turn int, call_id string, content string")
    tools = spark.createDataFrame([(n, {}, []) for n in "abcd"], "name string, parameters map<string,string>, required array<string>")
    rows = chats.format_chats(messages, calls, results, tools).collect()
    assert sorted((r.turn, r.depth, r.status) for r in rows if r.part == chats.CALL) == [
        (1, 0, "ok"), (3, 1, "unanswered"), (5, 0, "ok"), (7, 0, "unnamed"), (9, 0, "unnamed")]
    assert sorted((r.turn, json.loads(r.json)["content"], r.status) for r in rows if r.part == chats.RESULT) == [
        (1, "z", "ok"), (5, "x", "ok"), (6, "y", "repeated"), (7, "d", "unnamed"), (9, "d", "unnamed")]
