"""Very long texts take seconds and give the same results as short ones; furniture classes of pages.

All texts, pages and secrets are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwright.llm import lines, ngrams, secrets, textarrays, tokens


def test_long_words_count_as_the_library_counts(spark):
    from tokenizers import Tokenizer

    path, draw = tokens.tokenizer_path("byte_bpe_50k.json"), random.Random(3)
    words = ["".join(draw.choices("etaoinshrdlu", k=n)) for n in (1999, 2000, 2001, 30_000)] + ["a" * 5001, "ab" * 3000, "é" * 2500, "", "word"]
    library = Tokenizer.from_file(path)
    table = tokens.MergeTable(path)
    assert table.count([w.encode() for w in words]).tolist() == [len(library.encode(w, add_special_tokens=False).ids) for w in words]
    began = time.time()
    assert table.count(["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000)).encode()])[0] > 100_000
    assert time.time() - began < 60


def test_texts_split_by_the_rule_in_less_than_half_its_time():
    import regex

    split, draw = regex.compile(tokens.SPLIT).findall, random.Random(5)
    parts = [*"  \n\t'''stmdrevlSab1²٣é漢😀.,\xa0\x1c　", "'s", "'re", "'ll", "'ve", " '"]
    texts = [None, ""] + ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(30_000)]
    texts.append(" ".join("".join(draw.choices("etaoinshr", k=5)) for _ in range(500_000)))

    def found():
        for pieces, bounds in tokens.split_texts(pa.array(texts)):
            words = pieces.to_pylist()
            yield from (words[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))

    assert list(found()) == [split(t or "") for t in texts]
    began = time.process_time()
    split(texts[-1])
    by_rule = time.process_time() - began
    began = time.process_time()
    list(tokens.split_texts(pa.array(texts[-1:])))
    assert time.process_time() - began < by_rule / 2


@pytest.mark.parametrize("stage", [0, -1])
def test_stages_read_long_texts_in_small_batches(spark, stage):
    import corpus_pipeline

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["n"])

    other = spark.newSession()
    docs = other.range(0, 300, 1, 1).selectExpr("id as doc_id", "repeat('made up ', 10000) as text", "'en' as lang", "'s' as source", "80000L as n_chars")
    found = corpus_pipeline.STAGES[stage][1](other, docs, "")
    assert found.select("doc_id").distinct().count() == 300
    assert max(r.n for r in docs.mapInArrow(sizes, "n long").collect()) < 6_000_000


def test_use_of_word_sequences_is_summed_in_small_rows(spark, monkeypatch):
    texts = [f"made up words {k % 7} in text {k % 50} again" for k in range(400)] + [None, "", "short"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(9)
    raw = "".join(t or "" for t in texts).encode()
    offsets = np.cumsum([0, *(len(t or "") for t in texts)])
    codes = np.concatenate(list(textarrays.word_shingles(np.frombuffer(raw, np.uint8), offsets, 3)))
    used = np.bincount((codes >> np.uint64(64 - ngrams.SKETCH_BITS)).astype(np.int64), minlength=1 << ngrams.SKETCH_BITS)
    sent = ngrams._sketches(docs, 3, "text").select(F.octet_length("counts").alias("n")).collect()
    assert sent and max(r.n for r in sent) <= 1 << 16
    # Whole sketches must not go through Python tasks of another kind, which keep memory of their own.
    monkeypatch.setattr(type(docs), "rdd", property(lambda frame: pytest.fail("the sketch left the data frame")))
    assert (ngrams.rarity(docs, 3) == (4 * np.log2(used.astype(np.float32) + np.float32(1))).astype(np.uint8)).all()
    assert not ngrams.rarity(docs.limit(0), 3).any()


def test_very_many_secrets_in_one_text(spark):
    text = " ".join(f"token={k:08d} é" if k % 3 else f"token={k} x" for k in range(100_000))
    df = spark.createDataFrame([(text,), ("token=12345678",), ("none",), (" ".join(["token=abcdefgh"] * 301),)], "text string")
    found = [r.s for r in df.select(secrets.spans(F.col("text"), secrets.RULES[0]).alias("s")).collect()]
    want = [(m.start(), m.end()) for m in re.finditer(r"token=(\w+)", text) if len(m[1]) >= 8]
    assert [tuple(s) for s in found[0]] == want
    assert [tuple(s) for s in found[1]] == [(0, 14)] and not found[2] and [tuple(s) for s in found[3]] == [(15 * k, 15 * k + 14) for k in range(301)]


def test_very_many_repeated_lines_in_one_text(spark):
    docs = [(1, "\n".join(["kept line one", "", "kept line two"])), (2, "\n".join(["kept line one", "x", "", "kept line two"] * 25_000) + "\nlast")]
    got = {r.doc_id: r.text for r in lines.dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: docs[0][1], 2: "x\n" + "\n" * 25_000 + "last"}
