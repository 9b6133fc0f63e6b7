"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cardwright.llm.manifest import build_manifest, proof_digest, verify_rows

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, i string, digest int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def tree(nodes):
    """Top digest, and each node's siblings upwards."""
    place, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        proofs = [p + "".join(d for k, d in enumerate(runs[i // 3]) if k != i % 3) for p, i in zip(proofs, place)]
        place, nodes = [i // 3 for i in place], [digest(*r) for r in runs]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r) for r in groups[n]]) for n in names]
    root, tops = tree([t[0] for t in trees])
    return sorted([(r[0], leaf(r), sub, root, digest(p + top)) for n, (sub, proofs), top in zip(names, trees, tops) for r, p in zip(groups[n], proofs)], key=str)


def made(sizes):
    """Rows of made-up sources; a name that sorts otherwise by code unit is among them."""
    names = [None, "", "a", "=", "￮", "\U0001F600", "b"]
    return [(100 * k + i, names[k], None if i % 7 == 3 else f"line {i}\nand é", "x", i) for k, n in enumerate(sizes) for i in range(n)]


REPEATED = [(1, "a", "same", "x", 0)] * 3 + [(1, "a", "other", "x", 0), (None, "a", None, "x", 0), (2, None, "", None, None)]


@pytest.mark.parametrize("rows", [made([1]), made([4]), made([1, 3, 28, 2, 1, 9, 82]), REPEATED])
def test_manifest_equals_a_plain_tree(spark, rows):
    found = build_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS)
    got = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")))
    assert sorted([tuple(r) for r in got.collect()], key=str) == expected(rows)


def test_large_tables_are_joined_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr("cardwright.llm.manifest.BROADCAST_DIGESTS", 0)
    rows = made([30, 5])
    found = build_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS).select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")))
    assert sorted([tuple(r) for r in found.collect()], key=str) == expected(rows)


def test_changed_missing_and_unchanged_rows(spark):
    rows = made([5, 11])
    proofs = build_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS)
    # Changed on purpose for the test: row 100 has another text, row 101 is gone.
    now = [(*r[:2], "changed", *r[3:]) if r[0] == 100 else r for r in rows if r[0] != 101]
    checked = {r["doc_id"]: r for r in verify_rows(proofs, spark.createDataFrame(now, SCHEMA), COLUMNS).collect()}
    assert {k for k, r in checked.items() if not r["verified"]} == {100, 101}
    assert checked[101]["folded_root"] is None and checked[100]["folded_root"] != checked[100]["root"]


def test_an_empty_table_has_an_empty_manifest(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA), COLUMNS).count() == 0
