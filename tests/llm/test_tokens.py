"""Token counts, token files and packing against the tokenizers library itself."""

import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing, token_counts, token_files
from tidemark.llm.encoding import BYTE_LEVEL_PIECES, SEPARATOR_CONTROLS, WHITE_SPACE, TextEncoder, tokenizer_path

# Made-up texts with what tokenizers treat specially.
ODD = [None, "", " ", "a  b\n\n c", "it's DON'T we'll 12,5 3km ...", "<|endoftext|> x<|endoftext|>", "ŒUVRE İstanbul ΣΑΣ été,", "\x1ca\x1db c\x1e",
       " x\xa0y", "a" * 30_000, "日本 語12", "é x ́", "ª² ½$$$ w%%% __init__", "a\r\nb\tc ", "word " * 5_000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_library(name, sf_dir, spark):
    library, encoder = Tokenizer.from_file(tokenizer_path(name)), TextEncoder(tokenizer_path(name))
    texts = ODD + [r["text"] for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("text").collect()]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def _docs(spark, texts=ODD):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")


def test_counts_of_odd_texts(spark):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    counted = token_counts.count_tokens(_docs(spark), tokenizer_path("byte_bpe_50k.json"))
    assert {r["doc_id"]: r["n_tokens"] for r in counted.collect()} == {i: len(library.encode(t or "").ids) for i, t in enumerate(ODD)}
    assert token_counts.count_tokens(_docs(spark, []), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_frequent_pieces_are_cut_like_the_looked_up_ones(spark):
    # Made-up texts: white space of every kind, and characters that only some definitions count as such.
    texts = ODD + [f"a{c}{c} b  {c}" for c in WHITE_SPACE.replace("-", "\n\x0b\x0c\u2001\u2009") + SEPARATOR_CONTROLS + "\u180e\u200b\ufeff"]
    cut = {p for t in texts if t for p in re.findall(BYTE_LEVEL_PIECES, t) if len(p) <= 40}
    assert set(token_counts.frequent_pieces(_docs(spark, texts))) == cut


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 32])
def test_packed_ids_round_trip_and_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << min(bits, 31), 1_000).astype("<u4")
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-1_000 * bits // 8)
    assert (token_files.unpack_ids(packed, bits, 0, 1_000) == ids).all()
    assert (token_files.unpack_ids(packed, bits, 333, 111) == ids[333:444]).all()


def test_token_files_round_trip(spark, tmp_path):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    token_files.write_token_files(_docs(spark).repartition(5), f"{tmp_path}/ids", tokenizer_path("word_bpe_49k.json"), 2, block_ids=100)
    start, found = 0, token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("doc_id").collect()
    assert len(found) == len(ODD)
    for text, row in zip(ODD, found):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert (row["start"], row["n_tokens"], row["ids_crc32"], bytes(row["ids"])) == (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += row["n_tokens"]


def test_packing_is_gapless_whole_and_tight(spark):
    texts = ODD + ["some words here " * n for n in range(1, 400)]
    rows = packing.pack_documents(_docs(spark, texts), tokenizer_path("byte_bpe_50k.json"), capacity=512).collect()
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        documents.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
    for group in [*sequences.values(), *documents.values()]:
        end = 0
        for start, length in sorted(group):
            assert start == end
            end += length
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    assert {d: sum(n for _, n in p) for d, p in documents.items()} == {i: len(library.encode(t or "").ids) + 1 for i, t in enumerate(texts)}
    assert all(n == 512 for p in documents.values() for _, n in sorted(p)[1:])
    assert max(sum(n for _, n in g) for g in sequences.values()) <= 512
    assert len(sequences) <= 1.01 * sum(r["length"] for r in rows) / 512 + 1
