"""Packed token files, middle filling and target sampling.  All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crashlens.llm import queries, token_files
from crashlens.llm.middle_filling import LINES, Marks, fill_in_middle, rearrange, restore, restore_texts
from crashlens.llm.target_sampling import draw_like_target, word_runs
from crashlens.llm.token_files import BLOCK, pack_blocks, read_block, read_span, read_tokens, write_tokens

ODD = ["", None, "one", " \n\t ", "x" * 70_000, "a b c", "a b c", "It's <|endoftext|> ÉCLAIR   é 42", "Σ ΟΔΟΣ\r\n\n"]
SCHEMA = "doc_id long, text string, n_words string, form string, rank string, start string, blocks string"


def frame(spark, texts, first_id=0):
    """Documents in falling order of id, with columns whose names the operators use."""
    return spark.createDataFrame([(first_id + i, t, *"uvwxy") for i, t in reversed(list(enumerate(texts)))], SCHEMA)


def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as fh:
        return fh.read()


@pytest.mark.parametrize("ids", [[], [7], [5] * 3000, [0, 2**32 - 1] * 700, list(range(4000))])
def test_blocks_give_their_ids_back(ids):
    ids = np.array(ids, np.uint32)
    blocks, starts = pack_blocks(ids)
    back = np.concatenate([np.zeros(0, np.uint32), *(read_block(blocks, s) for s in starts.tolist())])
    assert len(starts) == -(-len(ids) // BLOCK) and (back[:len(ids)] == ids).all()


def test_few_large_ids_do_not_widen_a_block():
    ids = np.random.default_rng(1).integers(1000, 1016, BLOCK).astype(np.uint32)
    narrow = len(pack_blocks(ids)[0])
    ids[[3, 500]] = 4_000_000_000
    assert len(pack_blocks(ids)[0]) == narrow + 2 * 6


def test_token_files_hold_what_the_library_gives(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 50)
    library, r = Tokenizer.from_str(tokenizer_json()), random.Random(5)
    texts = ODD + [" ".join(r.choices(["the", "Wort,", "l'été", "x1.", "a...,", "e.", "漢字", "don't", "\t\n", "\x1c", "a\x1fb", "\u3000", "\x85", "", "n\u0303,", "'s."], k=r.randrange(900))) for _ in range(60)]
    texts.append("nul\x00signs \x00 here")
    write_tokens(frame(spark, texts), f"{scratch}/ids", tokenizer_json())
    got = {r["doc_id"]: r for r in read_tokens(spark, f"{scratch}/ids").collect()}
    sequence = []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids"]) == (len(sequence), len(ids), ids)
        sequence += ids
    for start, count in ((0, 5), (len(sequence) // 2, 3000), (len(sequence) - 7, 100)):
        span = sorted((r["place"], r["id"]) for r in read_span(spark, f"{scratch}/ids", start, count).collect())
        assert span == list(enumerate(sequence))[start:start + count]


def test_an_empty_table_gives_empty_token_files(spark, scratch):
    write_tokens(frame(spark, ODD).limit(0), f"{scratch}/ids", tokenizer_json())
    assert read_tokens(spark, f"{scratch}/ids").count() == 0


def test_rearranged_texts_can_be_restored(spark):
    r = random.Random(2)
    texts = ODD + ["a<S>b"] + ["".join(r.choices(["line\n", "\n", "é", "<", "<S", "P>", "x "], k=r.randrange(30))) for _ in range(200)]
    filled = fill_in_middle(frame(spark, texts))
    rows = {r["doc_id"]: r for r in filled.collect()}
    back = {r["doc_id"]: r["text"] for r in restore_texts(filled).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    for i, text in enumerate(texts):
        lines = re.findall(LINES, text or "")
        h = [int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
        row = rows[i]
        assert row["n_units"] == len(lines)
        if not text or re.search("<[PSM]>", text):
            assert (row["form"], row["text"], row["prefix_chars"], row["middle_chars"]) == ("plain", text or "", None, None)
            continue
        a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        spm = h[3] % 100 < 50
        assert row["text"] == (f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row["form"], row["prefix_chars"], row["middle_chars"]) == ("spm" if spm else "psm", len(prefix), len(middle))
    assert {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}
    assert fill_in_middle(frame(spark, ODD).limit(0)).count() == 0


def test_a_share_of_texts_stays_plain_and_units_can_be_words():
    import regex
    words = regex.compile(r"(\s*\S+|\s+)*")
    forms = [rearrange("one two three", i, words, percent=30) for i in range(1000)]
    assert 230 < sum(f[2] != "plain" for f in forms) < 370 and {f[1] for f in forms} == {3}
    assert all(restore(f[0], f[2]) == "one two three" for f in forms)
    with pytest.raises(ValueError):
        Marks("<P>", "<P>", "<M>")


def plain_draw(docs, target):
    """The drawn documents by the definition, one feature at a time."""
    def features(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return len(w), [zlib.crc32(f.encode()) % 10_000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]
    s, t = np.zeros(10_000), np.zeros(10_000)
    for counts, texts in ((s, docs), (t, target)):
        for text in texts:
            np.add.at(counts, features(text)[1], 1)
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + 10_000) / ((a + 1) * (t.sum() + 10_000)))) for a, b in zip(s, t)]
    out = {}
    for i, text in enumerate(docs):
        n, found = features(text)
        weight = sum(gain[f] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((i for i in out if out[i][0] >= 20), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(order[:25 * len(order) // 100], 1):
        out[i][4] = rank
    return out


def test_documents_are_drawn_as_defined(spark):
    r = random.Random(9)
    texts = ODD + [" ".join(r.choices(["Deep", "sea", "Fish-eat", "_", "élan", "rock", "9", "moon"], k=r.randrange(60))) for _ in range(300)]
    target = ["deep sea fish eat", None, "", "the moon rock"]
    got = draw_like_target(frame(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r["doc_id"]: [r["n_words"], r["n_features"], r["weight"], r["score"], r["rank"]] for r in got.collect()} == plain_draw(texts, target)
    empty = frame(spark, ODD).limit(0)
    assert draw_like_target(empty, empty).count() == 0


def test_longer_runs_stay_within_their_text():
    n, runs = word_runs(pa.array(["É Ç", "A b C d", "e", None, "f g h"]).slice(1), longest=3)
    assert n.tolist() == [4, 1, 0, 3] and [len(b) for _, b in runs] == [8, 5, 3]
    assert runs[2][1].tolist() == [zlib.crc32(t) % 10_000 for t in (b"a b c", b"b c d", b"f g h")]


def test_queries_return_whole_tables(spark, scratch):
    texts = ODD + ["a word " * 30] * 3
    frame(spark, texts).select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    frame(spark, ["a word"]).select("text").write.parquet(f"{scratch}/benchmark.parquet")
    for query, columns in ((queries.packed_token_ids, ["doc_id", "start", "n_tokens", "ids_crc32"]),
                           (queries.middle_filling_texts, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]),
                           (queries.benchmark_like_documents, ["doc_id", "n_features", "weight", "score", "rank"])):
        result = query(spark, scratch)
        assert result.columns == columns and sorted(r["doc_id"] for r in result.collect()) == list(range(len(texts)))
    sums = {r["doc_id"]: r["restored_sha256"] for r in queries.middle_filling_texts(spark, scratch).collect()}
    assert sums == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}
