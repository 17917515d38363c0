"""Packing, token files, pieces and sharding on small tables made up here."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from placemart.llm import packing, pieces, queries, sharding, token_files
from placemart.llm.tokens import WordEncoder, read_tokenizer
from tests.conftest import data_dir

ODD = [None, "", " ", "  two  spaces ", "a\n b \n\n c", "tab\tand\x1cmark", "ÄÖ 日本語 🙂 end", "x" * 3000, "word " * 2500,
       "same text", "same text", "<|endoftext|> as text", "not only <|endoftext|> at  the start<|endoftext|>", "it's 's ▁ mark"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(ODD)] + [(9, "same text", "clash", 0), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, block int").repartition(3)


def reference_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(read_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_word_encoder_equals_whole_text_encoding():
    import pyarrow as pa

    random.seed(3)
    texts = [t or "" for t in ODD] + ["".join(random.choice(" \n\t' \x85as1.é") for _ in range(random.randrange(12))) for _ in range(500)]
    ids, bounds = WordEncoder(read_tokenizer(), max_words=20).encode(pa.array(texts), 2)
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == reference_ids(text) + [2]


def test_plan_places_every_piece_once_without_gaps():
    random.seed(1)
    for capacity in (1, 2, 7, 30, 100):
        sizes = [random.randint(1, capacity) for _ in range(200)]
        counts = {n: sizes.count(n) for n in sizes}
        sequences, ranks = {}, {n: [] for n in counts}
        for length, first, end, sequence, each, offset in packing.sequence_plan(counts, capacity):
            ranks[length] += range(first, end)
            for k in range(end - first):
                sequences.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
        assert all(sorted(ranks[n]) == list(range(counts[n])) for n in counts)
        for places in sequences.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= capacity


def test_large_pieces_are_paired_best():
    # 60+40, 55+45 and 50+50 fill three sequences; the small pieces fill the gap of 70.
    plan = packing.sequence_plan({60: 1, 40: 1, 55: 1, 45: 1, 50: 2, 70: 1, 20: 1, 10: 1}, 100)
    assert 1 + max(run[3] for run in plan) == 4


def test_pack_keeps_every_token(docs):
    rows = packing.pack(docs, capacity=64, keep_ids=True).collect()
    by_doc = {}
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(np.array(r["token_ids"], "<u4").tobytes()) and r["length"] == len(r["token_ids"])
        by_doc.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["token_ids"]))
    for i, text in enumerate(ODD):
        ids = reference_ids(text) + [2]
        found = sorted(by_doc[i])[::2] if i == 9 else sorted(by_doc[i])  # document 9 is in the table twice
        assert [p for p, *_ in found] == list(range(len(found)))
        assert [t for _, start, part in found for t in part] == ids
        assert len(found) == -(-len(ids) // 64) and all(len(part) == 64 for *_, part in found[1:])
    whole = packing.sequences(packing.pack(docs, capacity=64, keep_ids=True)).collect()
    assert sum(len(r["token_ids"]) for r in whole) == sum(r["length"] for r in rows)
    assert max(len(r["token_ids"]) for r in whole) <= 64


def test_pack_of_nothing(docs):
    assert packing.pack(docs.limit(0)).count() == 0


def test_pieces_decode_to_the_exact_text(docs):
    table = pieces.read_pieces()
    encoded = pieces.encode(docs, table, dictionary=10, check=True)
    assert encoded.where("not restored").count() == 0
    texts = {r["doc_id"]: r["text"] for r in pieces.decode(encoded, table).collect()}
    assert texts[None] == "no id" and all(texts[i] == (t or "") for i, t in enumerate(ODD))
    plain = {r["doc_id"]: r["pieces"] for r in encoded.collect()}
    wide = {r["doc_id"]: r["pieces"] for r in pieces.encode(docs, table, dictionary=1000).collect()}
    assert plain == wide and plain[0] == plain[1] == []


def test_relational_lattice_finds_the_best_path(spark):
    table = pieces.PieceTable({"▁": (1, -3.0), "a": (2, -2.0), "b": (3, -2.0), "ab": (4, -3.0), "▁a": (5, -2.5),
                               "bb": (6, -3.5), "▁ab": (7, -9.0)}, list(range(100, 356)))
    words = ["▁", "▁a", "▁ab", "▁abb", "▁é", "▁bbab", "▁aébb"]
    found = pieces.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), table)
    assert {r["word"]: r["ids"] for r in found.collect()} == {w: table.best_path(w) for w in words}
    assert table.best_path("▁abb") == [5, 6] and table.best_path("▁é") == [1, 100 + 0xC3, 100 + 0xA9]


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("doc_id", "text")
    made_up = [(-1, "the theatre of unbelievable 日本語 🙂 naïveté"), (-2, "x" * 3000), (-3, "a\n b\tc"),
               (-4, "a    b"), (-5, "  two  spaces "), (-6, "def f():\n        return  1   "), (-7, " " * 45 + "x"), (-8, "  ")]
    docs = docs.union(spark.createDataFrame(made_up, docs.schema)).where(~F.contains("text", F.lit(pieces.SPACE)))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for dictionary in (0, 100_000):  # all words in the tasks, or all but the longest by the join
        rows = pieces.encode(docs, pieces.read_pieces(), dictionary=dictionary).collect()
        assert {r["doc_id"]: r["pieces"] for r in rows} == {i: library.encode(t) for i, t in texts.items()}


def test_shards_share_the_table_and_move_little(docs):
    shards = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_table(shards, 1009), sharding.fill_table(shards[:-1], 1009)
    shares = [before.count(i) for i in range(10)]
    assert max(shares) - min(shares) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.15 * 1009
    rows = sharding.with_shard(docs.withColumn("slot", F.lit("clash")), shards).collect()
    assert len(rows) == docs.count() and {r["shard"] for r in rows} <= set(shards)
    with pytest.raises(ValueError):
        sharding.fill_table(shards, 1000)


def test_shards_hold_whole_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    found = queries.shard_assignment(spark, data_dir("sf0.001"))
    files = found.inputFiles()
    assert found.columns == ["doc_id", "shard"] and all("/shard=shard-" in f for f in files)
    written = spark.read.parquet(*files).select(docs.columns)
    assert written.count() == found.count() == docs.count() and written.exceptAll(docs).count() == 0


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_files_across_blocks(spark, tmp_path, block):
    files = {"a": [5, 6, 0, 0, 7, 8, 9, 9, 9, 0], "b": [1, 2, 3], "c": [0], "d": []}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    rows = token_files.document_lengths(spark, str(tmp_path), 0, block_tokens=block).collect()
    found = sorted((r["file"][-1], r["document"], r["start"], r["tokens"], r["complete"]) for r in rows)
    assert found == [("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 5, True), ("b", 0, 0, 3, False), ("c", 0, 0, 0, True)]
