"""Byte-pair encoding and decoding of whole texts, long ones in parallel."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer


# Steps of a tokenizer for which `Words` gives the same ids.
WORD_STEPS = ["Sequence", "NFC", "Replace", "Lowercase", "Sequence", "Split", "ByteLevel"]
# The sign that a byte-level vocabulary writes for each byte: printable ones stand for themselves, others for the next free ones.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
SIGNS = dict(zip((b for b in range(256) if b not in PRINTABLE), range(256, 512), strict=False))


class Words(dict):
    """Ids, as bytes, of texts without white space; each different one is encoded once."""

    def __init__(self, tokenizer: Tokenizer, most: int = 1 << 19, length: int = 64):
        self.tokenizer, self.most, self.length = tokenizer, most, length

    def __missing__(self, word: str) -> bytes:
        ids = self.ids(word)
        if len(word) <= self.length:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, word: str) -> bytes:
        low = word.lower()
        if len(low) == len(word) and "Σ" not in word:  # otherwise lower case depends on a letter's place or adds a sign
            if word.isalpha() and unicodedata.is_normalized("NFC", word) and unicodedata.is_normalized("NFC", low):
                if low != word:
                    return self[low]
                signs = word if word.isascii() else word.encode().decode("latin-1").translate(SIGNS)
                return array("I", [t.id for t in self.tokenizer.model.tokenize(signs)]).tobytes()
            if word[-1:] in (".", ",", ";", ":", "!", "?") and word[:-1].isalpha():
                return self[word[:-1]] + self[word[-1]]
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()


class Codec:
    """Ids of a tokenizers file, and of text that was encoded in parts."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(os.path.expandvars(path))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        self.names = np.empty(self.tokenizer.get_vocab_size(), object)
        self.size = np.zeros(len(self.names), np.int64)  # characters of normalised text, or bytes of it
        for token, i in self.tokenizer.get_vocab().items():
            self.names[i] = token
            self.size[i] = len(token if token in self.special or not suffix else token.removesuffix(suffix))
        steps = json.loads(self.tokenizer.to_str())
        found = re.findall(r"'type': '(\w+)'", f"{steps['normalizer']} {steps['pre_tokenizer']}")
        self.words = Words(self.tokenizer) if found == WORD_STEPS and suffix else None

    def encode(self, text: str) -> np.ndarray:
        if self.words is None:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.frombuffer(b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" "))), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """Special tokens are kept."""
        if self.tokenizer.decoder is None:
            return " ".join(self.names[ids])
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def divisible(self, text: str, at: int) -> bool:
        """Whether the parts on both sides of `at` normalise alone as they do together."""
        pair, before, after = text[at - 1 : at + 1], text[max(0, at - 8) : at], text[at : at + 8]
        alone = "".join(unicodedata.normalize("NFC", part) for part in (before, after))
        if unicodedata.combining(pair[1]) or unicodedata.normalize("NFC", before + after) != alone or "".join(pair.split()) != pair:
            return False
        return not any(t in text[max(0, at - len(t) + 1) : at + len(t) - 1] for t in self.special)

    def halves(self, text: str, most: int) -> list[str]:
        """The text in parts of about `most` characters, halved again and again wherever it can be divided."""
        if len(text) <= most:
            return [text]
        middle = len(text) // 2
        at = next((i for i in range(middle, len(text)) if self.divisible(text, i)), None)
        return [text] if at is None else self.halves(text[:at], most) + self.halves(text[at:], most)

    def join(self, left: tuple[str, np.ndarray], right: tuple[str, np.ndarray], width: int = 64) -> tuple[str, np.ndarray]:
        """Ids of two neighbouring parts as one text.

        The window around the join is encoded anew and grows until two tokens in
        a row, at the same places, agree with either side's own ids.
        """
        (a, a_ids), (b, b_ids) = left, right
        while True:
            near, far = a[-width:], b[:width]
            ids, middle = self.encode(near + far), int(self.size[self.encode(near)].sum())
            ends = np.cumsum(self.size[ids])
            starts = ends - self.size[ids]
            before, after = int((ends <= middle).sum()), int((starts < middle).sum())
            drop_a, take_a = self._agreed(a_ids[::-1], ids[:before][::-1], middle - starts[:before][::-1])
            drop_b, take_b = self._agreed(b_ids, ids[after:], ends[after:] - middle)
            if width >= len(a):
                drop_a, take_a = len(a_ids), before
            if width >= len(b):
                drop_b, take_b = len(b_ids), len(ids) - after
            if drop_a is not None and drop_b is not None:
                new = ids[before - take_a : after + take_b]
                return a + b, np.concatenate([a_ids[: len(a_ids) - drop_a], new, b_ids[drop_b:]])
            width *= 2

    def _agreed(self, own: np.ndarray, new: np.ndarray, reach: np.ndarray) -> tuple[int | None, int]:
        """How many ids of `own` to replace by how many of `new`, both counted from the join outwards.

        reach: how far from the join each new id ends. The outermost new id lacks
        its context and doesn't count.
        """
        mine = np.cumsum(self.size[own[: int(reach[-1]) + 1 if len(reach) else 0]])
        _, i, j = np.intersect1d(mine, reach, return_indices=True)
        fits = (i > 0) & (j > 0) & (j < len(new) - 1)
        i, j = i[fits], j[fits]
        same = (own[i] == new[j]) & (own[i - 1] == new[j - 1])
        if not same.any():
            return None, 0
        last = np.flatnonzero(same)[-1]
        return int(i[last]) + 1, int(j[last]) + 1

    def concatenate(self, parts: list[tuple[str, np.ndarray]]) -> np.ndarray:
        """Joins neighbours pairwise until one text is left."""
        while len(parts) > 1:
            pairs = [self.join(parts[i], parts[i + 1]) for i in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[len(parts) - len(parts) % 2 :]
        return parts[0][1]


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The process's codec for a file."""
    return Codec(path)


def _mapped(rows: DataFrame, column: str, into: str, kind: str, change) -> DataFrame:
    """Adds a column made of another one value at a time, in batches of about a megabyte."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, out = 0, 0, []
            for i, value in enumerate(batch.column(column), 1):
                out.append(change(value.as_py()))
                size += len(out[-1])
                if size > 1 << 20 or i == len(batch):
                    part = batch.slice(first, i - first)
                    yield part.append_column(into, pa.array(out, pa.string() if kind == "string" else pa.binary()))
                    first, size, out = i, 0, []

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{fields}, `{into}` {kind}")


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", most: int = 32768) -> DataFrame:
    """The key and `ids` of every row: little-endian unsigned 32-bit integers as binary.

    A null text counts as empty. Texts over `most` characters are halved until no
    part is longer, the parts are encoded by different tasks, and their ids joined
    pairwise. Copies of a long text are encoded once.
    """
    whole = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    short = _mapped(whole.where(F.length("_text") <= most), "_text", "ids", "binary",
                    lambda t: codec(tokenizer).encode(t).tobytes()).drop("_text")
    long = whole.where(F.length("_text") > most).withColumn("_own", F.sha2("_text", 256))

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, value in zip(batch.column("_own"), batch.column("_text"), strict=True):
                parts = codec(tokenizer).halves(value.as_py(), most)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own.as_py()] * len(parts)), pa.array(range(len(parts)), pa.int32()), pa.array(parts)],
                    ["_own", "_part", "_text"])

    def concatenate(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["_part"])
        ids = codec(tokenizer).concatenate([(r["_text"], np.frombuffer(r["ids"], "<u4")) for r in rows])
        return pa.table({"_own": [rows[0]["_own"]], "ids": pa.array([ids.tobytes()], pa.binary())})

    parts = long.select("_own", "_text").dropDuplicates(["_own"]).mapInArrow(divide, "_own string, _part int, _text string")
    coded = _mapped(parts.repartition("_own", "_part"), "_text", "ids", "binary", lambda t: codec(tokenizer).encode(t).tobytes())
    joined = coded.groupBy("_own").applyInArrow(concatenate, "_own string, ids binary")
    return short.unionByName(long.select(key, "_own").join(joined, "_own").select(key, "ids"))


def decode_ids(coded: DataFrame, tokenizer: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Adds the text of each row's ids, special tokens included."""
    return _mapped(coded, ids, into, "string", lambda b: codec(tokenizer).decode(np.frombuffer(b or b"", "<u4")))
