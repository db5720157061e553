"""Token files: what is read back equals the tokenizer's own ids."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagewise.llm.bpe import codec
from stagewise.llm.token_files import read_token_files, with_checksum, write_token_files

PATH = "$TOKENIZER_DIR/word_bpe_49k.json"
TEXTS = [None, "", " \n\t", "Word, word. WORD! don't", "ÉCOLE Σας İstanbul étude 한 naïve x", "<|endoftext|>end",
         "a" * 5000, "x\ny\r\nz\x1cq 12½ ٣", "中文。ひらがな", "same", "same"]


def own_ids(text):
    return codec(PATH).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_have_the_ids_of_the_whole_text():
    draw = random.Random(4)
    signs = [*"abzAZ.,;!?'-0 \n\té", "É", "Σ", "ς", "İ", "ß", "ſ", "ﬁ", "́", "̧", "한", "하", "ᆫ", "'s", "'re", "ǅ", "Å", "中", "​",
             "٠", "\x1c", "\x85", " ", "﻿", "😀", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(draw.choices(signs, k=draw.randrange(1, 12)))
        assert codec(PATH).encode(text).tolist() == own_ids(text), ascii(text)


@pytest.mark.parametrize("files", [1, 3])
def test_files_hold_all_ids_in_order(spark, tmp_path, files):
    keys = [None, 7, -3, 5, 5, 1 << 40, 0, 2, 9, 11, 11]
    docs = spark.createDataFrame([(k, t, "clash", 1) for k, t in zip(keys, TEXTS, strict=True)],
                                 "doc_id bigint, text string, ids string, part int")
    write_token_files(docs, PATH, str(tmp_path / "ids"), end=1, files=files)
    rows = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(keys, key=lambda k: (k is not None, k or 0))
    start = 0
    for row in rows:
        assert row.start == start and row.n_tokens == len(row.ids)
        start += row.n_tokens
    found = sorted((r.doc_id is not None, r.doc_id or 0, r.ids) for r in rows)
    assert found == sorted((k is not None, k or 0, [*own_ids(t), 1]) for k, t in zip(keys, TEXTS, strict=True))
    one = with_checksum(read_token_files(spark, str(tmp_path / "ids"), F.col("doc_id") == 9)).collect()
    assert [(r.start, r.ids_crc32) for r in one] == [
        (r.start, zlib.crc32(np.array(r.ids, "<u4"))) for r in rows if r.doc_id == 9]


def test_no_documents_give_no_ids(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), PATH, str(tmp_path / "ids"), end=1)
    assert with_checksum(read_token_files(spark, str(tmp_path / "ids"))).count() == 0
