"""Operators on small texts against brute force.  All texts are made up."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from crashlens.llm import near_texts, queries
from crashlens.llm.decontaminate import covering_masks, drop_contaminated, find_passages
from crashlens.llm.line_dedup import dedup_lines
from crashlens.llm.near_vectors import near_vectors
from crashlens.llm.quality import fit_quality, grade_documents
from crashlens.llm.source_mix import choose_draws, count_sizes, mix_sources, plan_mix, size_class, source_targets, with_copies
from crashlens.llm.texts import word_hashes
from crashlens.llm.token_counts import PreTokenCounter, count_tokens, frequent_lengths
from crashlens.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, source string, size string, copies string"
ODD = ["", None, "one", " \n\t ", "x" * 70_000, "a b c", "a b c"]


def words(n: int, seed: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh", k=5)) for _ in range(n)]


def frame(spark, texts, source="s"):
    """Documents with extra columns that clash with names the operators use."""
    return spark.createDataFrame([(i, t, source, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def test_words_hash_alike_wherever_they_stand():
    texts = ["The  cat\tsat", "cat", None, "", "ÉCLAIR the", "é" * 3]
    hashes, bounds = word_hashes(pa.array(texts))
    assert bounds.tolist() == [0, 3, 4, 4, 4, 6, 7]
    assert hashes[1] == hashes[3] and hashes[0] == hashes[5] and len(set(hashes.tolist())) == 5


def test_near_texts_equal_brute_force(spark):
    base = words(60, 1)
    texts = ODD + [" ".join(base[:k] + words(60 - k, k)) for k in range(40, 61)] + [" ".join(base).upper()]
    texts += [" ".join(words(9, 5)[:n]) for n in (4, 5, 8, 9)]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 4 * len(a & b) >= 3 * len(a | b):
                    smallest[i] = min(smallest[i], smallest[j])
    got = near_texts.link_texts(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(s), smallest[i]) for i, s in enumerate(sets)}
    assert near_texts.link_texts(frame(spark, texts).limit(0)).count() == 0


def test_near_vectors_link_within_labels(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.1], 1), (3, [1.0, 0.0], 2), (4, [0.0, 0.0], 1), (5, None, 1),
            (6, [1.0, None], 1), (7, [float("nan"), 1.0], 1), (8, [1.0, 0.0], None), (9, [1.0, 0.0], 1), (10, [0.9, 0.4], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(df).collect()}
    alone = {i: (0, i, True) for i in (3, 4, 5, 6, 7, 8)}
    assert got == {**alone, 1: (2, 1, True), 2: (3, 1, False), 9: (2, 1, False), 10: (1, 1, False)}
    assert near_vectors(df.limit(0)).count() == 0


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as fh:
        model = fh.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    counter = PreTokenCounter(model, frequent_lengths(model))
    r = random.Random(3)
    texts = ["".join(r.choices(["the", "Wort", " ", "  ", "\n", "▁", "é", "<s>", "漢", "\u00a0", "x1"], k=12)) for _ in range(500)]
    assert [counter.count(t) for t in texts] == [len(library.encode(t)) for t in texts]
    got = count_tokens(frame(spark, ODD), path).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in got] == [len(library.encode(t or "")) for t in ODD]


def test_targets_share_the_excess_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 100)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # 465 words: a and the null source stop at twice their size, b and c share the rest 2 to 1.
    assert got == pytest.approx({"a": 20, None: 200, "b": 490 / 3, "c": 245 / 3})


def sized(docs):
    return count_sizes(docs.select("doc_id", "source", size_class(F.col("text")).alias("class"), "text"))


def test_mix_repeats_documents_as_planned(spark):
    docs = frame(spark, [" ".join(words(20, i)) for i in range(300)]).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 3))
    sizes = sized(docs)
    plan = {r["doc_id"]: r for r in with_copies(sizes, plan_mix(sizes)).collect()}
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {
        i: r["copies"] for i, r in plan.items() if r["copies"]}
    assert sum(r["copies"] * 20 for r in plan.values()) == pytest.approx(9000, rel=0.01)
    assert mix_sources(frame(spark, ODD)).count() >= len(ODD)
    assert mix_sources(docs.limit(0)).count() == 0


def test_every_source_meets_its_target(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = queries.document_mix(spark, folder).collect()
    sources = {}
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        sources.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    for (_, target), taken in sources.items():
        assert sum(taken) == pytest.approx(target, rel=0.02)
    again = {r["doc_id"]: r["taken"] for r in queries.document_mix(spark, folder).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}


def test_small_documents_make_up_for_large_ones():
    sizes = np.zeros((3, 4))
    sizes[2, 1], sizes[0] = 100, [10, 10, 10, 10]
    assert choose_draws(sizes, 0.5).tolist() == [4, 0, 0] and choose_draws(sizes, 0.8).tolist()[2] >= 2


def test_later_copies_of_line_runs_go(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny", "a\nb", "q\nq\nq\nq\nq", None, "", "a\nb\nc\nd"]
    got = {r["doc_id"]: (r["text"], r["n_lines_removed"]) for r in dedup_lines(frame(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: ("x\n\ny", 4), 2: ("a\nb", 0), 3: ("q", 4), 4: (None, 0), 5: ("", 0), 6: ("", 4)}


def test_benchmark_passages_are_found_with_substitutions(spark):
    item, other = words(30, 7), words(30, 8)
    changed = [w if i % 8 != 4 else "other" for i, w in enumerate(item)]
    texts = ODD + [" ".join(words(50, 9) + item), " ".join(changed + words(9, 10)), " ".join(item[:9] + words(60, 11)),
                   " ".join(item[10:28])]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None)], "item_id long, text string")
    n = len(ODD)
    found = find_passages(frame(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(n, 1), (n + 1, 1), (n + 3, 1)}
    assert drop_contaminated(frame(spark, texts), benchmark).count() == len(texts) - 3


def test_swapped_identity_terms_hardly_change_the_score(spark):
    rows = [(i, " ".join(words(8, i) + (["idiot"] if i % 8 == 0 else []) + (["muslim"] if i % 4 == 0 or i % 16 == 1 else []))) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(800).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    tests = spark.createDataFrame([(0, "you idiot"), (1, "a muslim baker"), (2, "a christian baker"), (3, None)], "doc_id long, text string")
    def scores(fairness):
        model = fit_toxicity(docs, labels, fairness=fairness)
        return [r["score"] for r in score_toxicity(tests, model).orderBy("doc_id").collect()]
    plain, fair = scores(0.0), scores(50.0)
    assert plain[1] > 0.5 > plain[2]
    assert abs(fair[1] - fair[2]) < 0.2 * abs(plain[1] - plain[2])
    assert fair[0] > fair[3]


def test_grades_come_in_order(spark):
    def text(i):
        return " ".join(words(20, i)[:20 - 5 * (i % 4)] + ["good"] * (5 * (i % 4)))
    docs = spark.createDataFrame([(i, text(i)) for i in range(800)], "doc_id long, text string")
    labels = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 4).cast("int").alias("quality"))
    graded = grade_documents(docs, fit_quality(docs, labels)).where("doc_id >= 600").collect()
    mean = [sum(r["expected_grade"] for r in graded if r["doc_id"] % 4 == k) / 50 for k in range(4)]
    assert mean == sorted(mean) and mean[3] - mean[0] > 2
    assert grade_documents(frame(spark, ODD), fit_quality(docs, labels.limit(0))).count() == len(ODD)


def test_short_benchmark_items_are_found(spark):
    five, two = words(5, 40), words(2, 41)
    texts = [" ".join(words(30, 42) + five), " ".join(five[:2] + ["x"] + five[3:] + words(30, 43)),
             " ".join(five[:3] + words(30, 44)), " ".join(words(9, 45) + two + words(9, 46)), two[0]]
    benchmark = spark.createDataFrame([(1, " ".join(five)), (2, " ".join(two)), (3, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["start"]) for r in find_passages(frame(spark, texts), benchmark).collect()}
    assert found == {(0, 1, 30), (1, 1, 0), (3, 2, 9)}


def test_lines_of_white_space_are_blank(spark):
    header = "a\r\n\t\r\nb\r\n\r\nc\r\n\u3000\r\n"
    got = {r["doc_id"]: r["text"] for r in dedup_lines(frame(spark, [header + "one", header + "two"])).collect()}
    assert got == {0: header + "one", 1: "\t\r\n\r\n\u3000\r\ntwo"}


def test_line_runs_equal_brute_force(spark):
    r = random.Random(4)
    texts = ["\n".join(r.choices(["a", "b", "c", " d", "", "e"], k=r.randrange(12))) for _ in range(60)]
    runs = {}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        filled = [k for k, x in enumerate(lines) if x.strip()]
        for k in range(len(filled) - 2):
            runs.setdefault(tuple(lines[j].strip() for j in filled[k:k + 3]), []).append((i, filled[k:k + 3]))
    gone = {(i, j) for places in runs.values() for i, lines in places[1:] for j in lines}
    want = {i: "\n".join(x for j, x in enumerate(t.split("\n")) if (i, j) not in gone) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in dedup_lines(frame(spark, texts)).collect()} == want


@pytest.mark.parametrize("size,changed", [(7, 1), (8, 1), (10, 2), (12, 2), (15, 3), (16, 3), (40, 8)])
def test_short_and_long_items_are_found_at_the_least_similarity(spark, size, changed):
    r, texts, items = random.Random(size), [], []
    for i in range(100):
        item = words(size, 60_000 + i)
        places = r.sample(range(size), changed)
        items.append((i, " ".join(item)))
        texts.append(" ".join(words(20, 61_000 + i) + [w if k not in places else "x" for k, w in enumerate(item)] + words(20, 62_000 + i)))
    found = find_passages(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(100)}


def test_masks_are_few():
    assert [len(covering_masks(n, 0.8)) for n in range(1, 17)] == [1, 1, 1, 1, 4, 5, 3, 2, 2, 3, 2, 2, 2, 2, 2, 2]


@pytest.mark.parametrize("tile_rows", [7, 1024])
def test_near_vectors_equal_brute_force(spark, tile_rows):
    r = np.random.default_rng(3)
    centres = r.normal(size=(40, 12))
    vectors = centres[r.integers(0, 40, 900)] + r.normal(size=(900, 12)) * 0.25
    vectors[::50] = vectors[3]
    labels = r.integers(0, 3, 900)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :]) & ~np.eye(900, dtype=bool)
    smallest = np.arange(900)
    for _ in range(900):
        before = smallest.copy()
        smallest = np.minimum(smallest, np.where(near, smallest[None, :], 900).min(axis=1))
        if (before == smallest).all():
            break
    df = spark.createDataFrame([(i, v.tolist(), int(l)) for i, (v, l) in enumerate(zip(vectors, labels))],
                               "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(df, tile_rows=tile_rows).collect()}
    assert near.sum() > 2000 and got == {i: (int(near[i].sum()), int(smallest[i])) for i in range(900)}


def test_toxicity_is_told_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = queries.document_toxicity(spark, folder)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("predicted", "toxic").collect()
    assert len(rows) > 30 and sum(r["predicted"] == r["toxic"] for r in rows) >= 0.95 * len(rows)
