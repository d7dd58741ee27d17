"""Token counts and ids against the tokenizer libraries, on made-up texts with odd characters."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlake.llm import bpe_codec, token_counts

PIECES = ["a", "the", " ", "  ", "\n", "\t", "é", "123", "\xa0", "\x1c", "　", "▁", "<s>", "<|endoftext|>", "'s", "日本", "😀",
          "́", "-----", "²", "_", "\x00", "\r\n", "!?", "ing", "<0x0A>", "THE"]


def odd_texts(n=3000):
    rng = random.Random(4)
    return ["", " ", *("".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(n)), "word " * 30_000, "x" * 5_000]


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_library():
    path = model("piece_bpe_32k.model")
    with open(path, "rb") as f:
        counter = token_counts.PrefixCounter(f.read())
    texts = odd_texts()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert counter.counts(texts) == [len(ids) for ids in library.encode(texts)]
    for text in texts[:200]:
        prefixes = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        assert counter.fitting(text, 7) == max(i for i, n in enumerate(prefixes) if n <= 7)


def test_cutting_a_counted_text_looks_into_one_word_only(monkeypatch):
    with open(model("piece_bpe_32k.model"), "rb") as f:
        counter = token_counts.PrefixCounter(f.read())
    text = " ".join(f"word{i}" for i in range(500))
    uncounted = [counter.fitting(text, n) for n in (1, 700, 701, 702)]
    counter.counts([text])
    looked_into, tables = [], counter._last.tables
    monkeypatch.setattr(counter._last, "tables", lambda words: looked_into.extend(words) or tables(words))
    assert [counter.fitting(text, n) for n in (1, 700, 701, 702)] == uncounted
    assert len(looked_into) <= 4


def test_ids_equal_the_library_and_decode_back():
    path = model("byte_bpe_50k.json")
    with open(path, "rb") as f:
        codec = bpe_codec.ByteCodec(f.read())
    texts = odd_texts()
    library = Tokenizer.from_file(path)
    ids = codec.encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert [codec.decode(i) for i in ids] == texts


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (2, ""), (None, "two words")]])
def test_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' ids", "1 key")
    counted = token_counts.count_tokens(docs, model("piece_bpe_32k.model"), 1).collect()
    assert sorted((r.n_bytes, r.n_tokens > 0, r.over_limit, r.fitting_chars) for r in counted) == (
        [(0, False, False, 0)] * 3 + [(9, True, True, 3)] if rows else []
    )
    encoded = bpe_codec.encode(docs, model("byte_bpe_50k.json"))
    decoded = bpe_codec.decode(encoded, model("byte_bpe_50k.json")).collect()
    assert all(r.decoded == r.text for r in decoded) and len(decoded) == len(rows)
    both = bpe_codec.encode(docs, model("byte_bpe_50k.json"), decoded="text")
    assert both.columns == ["doc_id", "key", "ids", "text"]
    assert sorted(map(str, both.select("text", "ids").collect())) == sorted(map(str, encoded.select("text", "ids").collect()))


def test_long_batches_are_cut_between_texts(spark):
    texts = [None, "", "one " * 5, None, "two " * 7, "x"]
    batch = spark.createDataFrame([(t,) for t in texts], "text string").toArrow().combine_chunks().to_batches()[0]
    parts = list(bpe_codec._slices(batch, "text", 16))
    assert [t for p in parts for t in p.column("text").to_pylist()] == texts and len(parts) == 3
