"""Benchmark overlap against a search of every window of words."""

from __future__ import annotations

import re

import pytest

from cardwright.llm.decontamination import clean_documents, overlaps

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    windows = {}
    for key, text in items:
        found = tokens(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i:i + 10]), set()).add(None if key is None else str(key))
    out = []
    for key, text in docs:
        found, hit, shared = tokens(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if tuple(found[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    shared |= windows[tuple(found[i:i + size])]
        out.append((key, len(found), len(hit), sorted(shared - {None})))
    return sorted(out, key=str)


def numbered(first, last):
    return " ".join(f"w{i}" for i in range(first, last))


# Made-up texts: passages at the edges, in other case and punctuation, one word short, and repeated.
ITEMS = [(1, numbered(0, 30)), (2, numbered(25, 40)), (3, "Short, item"), (4, ""), (5, None), (6, "été"), (None, numbered(50, 60)),
         (7, " ".join(["ha"] * 12)), (7, numbered(70, 80))]
DOCS = [(1, numbered(0, 30)), (2, "x " + numbered(5, 15).upper() + " y"), (3, "x " + numbered(5, 14) + " y"), (4, None), (5, ""), (6, "..."),
        (7, "a short--ITEM! b short x item"), (8, "été Été éte"), (9, numbered(20, 45) + " z " + numbered(0, 12)), (10, numbered(50, 60)),
        (11, " ".join(["ha"] * 40)), (11, " ".join(["ha"] * 9)), (None, numbered(26, 39)), (12, " ".join(["word"] * 50_000) + " " + numbered(70, 80))]


def rows(df):
    return sorted([(r["doc_id"], r["n_words"], r["n_hit"], list(r["items"])) for r in df.collect()], key=str)


@pytest.mark.parametrize("docs,items", [(DOCS, ITEMS), (DOCS, []), ([], ITEMS), (DOCS, ITEMS[:2])])
def test_overlaps_equal_a_search_of_every_window(spark, docs, items):
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    assert rows(overlaps(d, b)) == brute_force(docs, items)


def test_a_large_benchmark_is_joined_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr("cardwright.llm.decontamination.BROADCAST_PRINTS", 0)
    found = overlaps(spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert rows(found) == brute_force(DOCS, ITEMS)


def test_clean_documents_keep_all_columns(spark):
    docs = spark.createDataFrame([(1, numbered(0, 20), "a", 5), (2, "clean text", "b", 6), (3, numbered(0, 10) + " " + numbered(100, 190), "c", 7)],
                                 "doc_id long, text string, items string, n_hit int")
    items = spark.createDataFrame([(1, numbered(0, 20))], "item_id long, text string")
    assert [tuple(r)[2:] for r in clean_documents(docs, items).collect()] == [("b", 6)]
    assert sorted(r["doc_id"] for r in clean_documents(docs, items, most=0.1).collect()) == [2, 3]
