"""Corpus operators against brute force on small, odd inputs (all texts, pages and secrets are made up for the tests)."""

from __future__ import annotations

import os
import random
import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwright.llm import embeddings, language, lines, mixing, ngrams, packing, secrets, tokens, topk
from cardwright.llm.blocks import BLOCK, HIGH, LOW
from cardwright.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, score string, key string"


def components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def corpus(spark):
    draw = random.Random(4)
    words = ["w%d" % k for k in range(300)]
    base = [[draw.choice(words) for _ in range(n)] for n in (1, 2, 3, 40, 60, 400)]
    texts = [None, "", " \t\n", "...", "one"]
    for own in base:
        texts += [" ".join(own)] * 3
        for _ in range(12):
            other = list(own)
            for _ in range(draw.randint(1, 3)):
                other[draw.randrange(len(other))] = draw.choice(words)
            texts.append(" ".join(other).upper() if draw.random() < 0.3 else "\n".join(other))
    rows = [(k, t, "en", "s", "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[-1]], DOCS), texts


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 130)] + [(5, 5)]
    got = {r.node: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == components({x for link in links for x in link}, links)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(spark, size, percent):
    docs, texts = corpus(spark)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components(range(len(sets)), links)
    got = ngrams.similar_documents(docs, size, percent).collect()
    assert len(got) == len(texts) + 1
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), want[r.doc_id]) for r in got)


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((6, 16))
    rows = [(k, (centres[k % 6] + 0.08 * draw.standard_normal(16)).tolist(), k % 2) for k in range(150)]
    rows += [(200 + k, rows[0][1], 0) for k in range(5)]
    good = [r for r in rows]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [None] * 16, 0), (304, rows[0][1], None)]
    unit = {r[0]: np.array(r[1]) / np.linalg.norm(r[1]) for r in good}
    label = {r[0]: r[2] for r in good}
    links = [(a, b) for a, b in combinations(unit, 2) if label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    want = components([r[0] for r in rows], links)
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert links and sum(r.n_links for r in got.values()) == 2 * len(links)
    assert all(got[k].component_id == c and got[k].kept == (k == c) for k, c in want.items())


def test_top_k_matches_all_scores(spark):
    draw = np.random.default_rng(2)
    v = draw.integers(-1024, 1024, (400, 8))
    v[50:60] = v[49]
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(v)], "id long, v array<long>")
    got = {tuple(r) for r in topk.top_k(table.where("id % 40 = 0"), table, 5).collect()}
    want = set()
    for q in range(0, 400, 40):
        order = sorted((int(-(v[q] @ v[k])), k) for k in range(400) if k != q)[:5]
        want |= {(q, n + 1, k, -s) for n, (s, k) in enumerate(order)}
    assert got == want and not topk.top_k(table.limit(0), table.limit(0)).count()


def test_repeated_candidates_take_one_place(spark):
    table = spark.createDataFrame([(k, [k, 1]) for k in range(20) for _ in range(10)], "id long, v array<long>")
    got = topk.top_k(table.where("id = 5"), table, 10).orderBy("rank").collect()
    assert [r.vec_id for r in got] == list(range(19, 9, -1))


def test_lines_keep_the_first_of_each_group(spark):
    long = "a line of made-up text that is long enough to count as one"
    texts = [f"{long}\nshort\nunique words in the first document here", f"other opening words of another kind\n{long}", f"{long}!", None, ""]
    got = {r.doc_id: r for r in lines.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[k].text for k in range(5)] == [texts[0], "other opening words of another kind", "", None, ""]
    assert [got[k].dropped_lines for k in range(5)] == [0, 1, 1, 0, 0]


def test_short_lines_go_if_they_repeat(spark):
    texts = ["All rights reserved.\n\nok\n \u3000\n全部重复", "ok\n\nAll rights reserved.\nOK\n \u3000\n全部重复\nok"]
    got = {r.doc_id: r for r in lines.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[k].text for k in range(2)] == [texts[0], "\nOK\n \u3000"]
    assert [got[k].dropped_lines for k in range(2)] == [0, 4]


def test_few_lines_that_meet_are_compared_together():
    draw, rows, group = random.Random(7), [], []
    for k in range(4000):
        line = "".join(draw.choices("abcdefgh é漢", k=draw.choice([8, 9, 40, 200])))
        for _ in range(draw.choice([2, 2, 2, 3, 5])):
            at = draw.randrange(len(line))
            rows.append(draw.choice([line, line[:at] + "#" + line[at + 1:], line[at // 8:], line[::-1], line + line]))
            group.append(k)
    group = np.array(group)
    ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group)).tolist()

    def together():
        for at, end in zip([0, *ends[99::100]], ends[99::100]):
            left, right = lines._compare_few(pa.array(rows[at:end]), group[at:end], 80)
            yield from zip((at + x for x in left), (at + x for x in right))

    def apart():
        for at, end in zip([0, *ends], ends):
            ids, block = np.arange(at, end), np.zeros(end - at, dtype=np.int32)
            run = pa.table({"h": ids, "line": rows[at:end], BLOCK: block, LOW: block, HIGH: block})
            found = lines._compare_many(run, 80)
            yield from zip(found["a"].to_pylist(), found["b"].to_pylist()) if found else ()

    began = time.process_time()
    got = list(together())
    between = time.process_time()
    want = list(apart())
    assert components(range(len(rows)), got) == components(range(len(rows)), want) and want
    assert 2 * (between - began) < time.process_time() - between


def test_lines_match_brute_force_in_groups_of_any_size(spark):
    draw = random.Random(11)
    base = ["".join(draw.choices("abcdefghij klmnop", k=n)) for n in (30, 60, 90, 120, 70_000)]
    texts = []
    for n, line in zip((2, 5, 40, 600, 3), base):
        for _ in range(n):
            at = draw.randrange(len(line))
            texts.append(line[:at] + draw.choice("XYZ") + line[at + 1:] if draw.random() < 0.9 else line)
    draw.shuffle(texts)
    sets = [{t[k:k + lines.SHINGLE] for k in range(len(t) - lines.SHINGLE + 1)} for t in texts]
    alike = [(a, b) for a, b in combinations(range(len(texts)), 2) if len(texts[a]) == len(texts[b])
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = components(range(len(texts)), alike)
    got = {r.doc_id: r.dropped_lines for r in lines.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {k: int(root[k] != k) for k in root}


def test_mix_meets_targets_and_repeats(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 20).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 5)).alias("source"))
    first, again = (sorted(mixing.mix_sources(docs).collect(), key=lambda r: r.doc_id) for _ in range(2))
    assert first == again
    for source in {r.source for r in first}:
        own = [r for r in first if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 20 and sum(r.size for r in own) == own[0].source_size


def test_packing_places_every_token_once(spark):
    sizes = [None, 0, 1, 512, 513, 8192, 8193, 30000] + [k % 700 + 1 for k in range(500)]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n long"), "n").collect()
    for k, n in enumerate(sizes):
        own = sorted((r.start, r.tokens) for r in rows if r.doc_id == k)
        assert sum(t for _, t in own) == (n or 0) and all(a + t == b for (a, t), (b, _) in zip(own, own[1:]))
    held: dict = {}
    for r in rows:
        if r.tokens:
            held.setdefault((r.sequence_id, r.sequence_length), []).append((r.offset, r.tokens))
    assert all(sum(t for _, t in own) <= length and len({a for a, _ in own}) == len(own) for (_, length), own in held.items())


def test_sequences_hold_tokens_not_words(spark, tmp_path):
    import corpus_pipeline
    from cardwright.llm import jobs

    docs = spark.createDataFrame([(0, None), (1, "漢字" * 6000), (2, "unbelievably, x-ray's 12345"), (2, "again")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    counted = tokens.count_tokens(docs, tokens.tokenizer_path("byte_bpe_50k.json"))
    want = {r.doc_id: r.n for r in counted.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    assert want[1] > 8192
    for packed in (jobs.packed_documents(spark, str(tmp_path)), corpus_pipeline.pack_sequences(spark, docs, "")):
        assert {r.doc_id: r.n for r in packed.groupBy("doc_id").agg(F.sum("tokens").alias("n")).collect()} == want


def test_ledger_scans_only_what_is_new(spark):
    texts = ["token=token = abcdefghijk", "x Password: 'abcdefgh12' AKIA" + "Z" * 12, "0123456789abcdef" * 2, None]  # made-up secrets
    versions = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("content", secrets.content_address(F.col("text")))
    ledger = secrets.scan_unseen(versions)
    assert ledger.count() == 4 * len(secrets.RULES)
    assert secrets.scan_unseen(versions, ledger).count() == 0
    newer = (*secrets.RULES[:2], secrets.Rule("hex", secrets.RULES[2].pattern, 1, 32, version=2))
    assert secrets.scan_unseen(versions, ledger, newer).select("rule").distinct().collect() == [("hex",)]
    found = {r.doc_id: r.s for r in secrets.findings_by_path(versions, ledger).withColumn("s", secrets.span_list()).collect()}
    assert found == {0: "", 1: "assign:2:23,access:25:41", 2: "hex:0:32", 3: ""}


def test_token_counts_match_the_library(spark):
    from tokenizers import Tokenizer

    path = tokens.tokenizer_path("byte_bpe_50k.json")
    texts = [None, "", "aaaaaaa bbb  \n\n x's 12é漢😀", "<|endoftext|> a <|endoftext|>", "q" * 3000]
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in tokens.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()}
    assert got == {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}


def test_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).withColumn("score", F.lit("clash"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train_language_model(docs.where(~held))
    got = language.predict_language(docs.where(held & F.col("lang").isNotNull()), model)
    assert got.where("lang = lang_pred").count() >= 0.95 * got.count()
    blank = spark.createDataFrame([(1, None), (2, "12 ...")], "doc_id long, text string")
    assert {tuple(r)[2:] for r in language.predict_language(blank, model).collect()} == {("und", 0.0)}


def test_pipeline_takes_odd_and_empty_tables(spark):
    import corpus_pipeline

    docs = corpus(spark)[0].withColumn("n_chars", F.length("text").cast("long"))
    for table in (docs, docs.limit(0), docs.withColumn("lang", F.lit(None).cast("string"))):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = corpus_pipeline.cut_lineage(stage(spark, table, ""), "test")
            assert table.columns == docs.columns
        packed = corpus_pipeline.STAGES[-1][1](spark, table, "")
        assert packed.where("tokens > 0").count() == table.where(F.length(F.trim("text")) > 0).count()
