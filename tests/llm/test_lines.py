"""Quality rules against plain loops on texts made up for the test."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from tillflow.llm.lines import frequent_lines, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, source string, text string, lines int, kept string"
PROSE = "the quick brown fox jumps over one lazy dog near a river bank number {}"


def expected(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered), failed)


def test_measures_equal_plain_counts(spark):
    texts = [None, "", " \t\n\x0b ", "one", "a b c d e", "a b c d e f", "a a a a a a a", "a b c d e a b c d e x a b c d e",
             "x\ny\nx \nx\n\n \ny", "# * $ % & | < > é ü 😀😀 z", "\x1cnot\x1fa break\r\nnot\r\n", PROSE.format(1),
             "x y z u v w " * 3000, " ".join(map(str, range(20000))) + " 7 8 9 10 11 12"]
    rows = [(i, "a", t, 0, "") for i, t in enumerate(texts)]
    got = {r.doc_id: tuple(r)[1:7] for r in quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_lines_that_many_texts_of_a_host_share_are_removed(spark):
    note = "All rights reserved by the people who run this site and nobody else at all"
    rows = [(i, "shop", f"{note}\n{PROSE.format(i)} and then it went on for quite a while longer {i}", 0, "") for i in range(20)]
    rows += [(100 + i, "shop", f" {note.upper()}\r\n{i}", 0, "") for i in range(3)]      # little else is left
    rows += [(200, "blog", note, 0, "")]                                                 # rare on its own host
    rows += [(300 + i, "shop", PROSE.format("copied"), 0, "") for i in range(30)]        # copies of one text count once
    rows += [(400, None, note, 0, ""), (300, "shop", PROSE.format("copied"), 0, "")]
    got = defaultdict(list)
    for r in quality_rules(spark.createDataFrame(rows, SCHEMA)).collect():
        got[r.doc_id].append(r.kept)
    assert {i for i, kept in got.items() if not all(kept)} == {100, 101, 102}
    assert len(got[300]) == 2


def test_shared_lines_are_taken_out_of_the_text(spark):
    own = [f"  {PROSE.format(i)} \r\n\n \n{i} more words of its own" for i in range(12)]
    rows = [(i, "shop", f"Home | Cart\r\n{text}\n\tHOME | CART".replace("\t", " "), 0, "") for i, text in enumerate(own)]
    rows += [(20, "blog", "Home | Cart\n" + own[0], 0, ""), (21, "shop", None, 0, "")]
    got = {r.doc_id: r.cleaned for r in quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == dict(enumerate(own)) | {20: "Home | Cart\n" + own[0], 21: ""}


def test_frequent_lines_equal_a_plain_count(spark):
    rows = [(h, t, x) for h in "ab" for t in range(12) for x in range(6) if (t * 7 + x * (3 if h == "a" else 5)) % 4 <= x % 4]
    found = defaultdict(set)
    for h, t, x in rows * 2:
        found[h, x].add(t)
    texts = {h: len({t for g, t, _ in rows if g == h}) for h in "ab"}
    lines = spark.createDataFrame(rows * 2, "host string, text long, line long")
    got = {tuple(r) for r in frequent_lines(lines, 3, 0.5).collect()}
    assert got == {k for k, v in found.items() if len(v) > 3 and len(v) > 0.5 * texts[k[0]]}


def test_no_documents(spark):
    assert quality_rules(spark.createDataFrame([], SCHEMA)).collect() == []
