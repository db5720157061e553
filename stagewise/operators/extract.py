"""Text of résumé files as a Spark job.

Python only unpacks: it inflates the content streams of a PDF and takes the text
pieces out of Word's containers, one file at a time. Finding, decoding, ordering
and joining the text is left to DataFrame expressions. A file that can't be read
becomes an error row and stops nothing. Text layers only; Word files of the old
kind are read up to 109 sector tables (about 7 MB), and not if their list of pieces
takes less than 4 KB.
"""

from __future__ import annotations

import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.udf import ship_by_value

ship_by_value(__name__)

PIECES = "file bigint, id string, ext string, page_no int, place int, text string, stream binary, error string"

_STREAM = re.compile(rb"<<(.*?)>>\s*stream\r?\n(.*?)\r?\nendstream", re.S)
_OBJECT = re.compile(rb"(\d+)\s+\d+\s+obj\b(.*?)\bendobj", re.S)
# In a PDF's content: a string, and a string or an array of strings that is shown, or a step to the next line.
STRING = r"(?s)\((?:[^\\()]++|\\.)*+\)|<[0-9A-Fa-f\s]*+>"
SHOWN = rf"(?:{STRING})\s*Tj|\[(?:{STRING}|[^\]()<>]++)*+\]\s*TJ|T\*"
ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "b": "\b", "f": "\f"}
# What Windows-1252 has in the place of the control characters 128 to 159.
WINDOWS = bytes(range(128, 160)).decode("cp1252", errors="replace")
_W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
_OLE_MAGIC, _OLE_END = bytes.fromhex("d0cf11e0a1b11ae1"), 0xFFFFFFFA


class UnreadableFile(ValueError):
    pass


def _page_texts(content: bytes) -> list[bytes]:
    """Bodies of the content streams of each page, in the order of the page tree."""
    objects = {int(n): body for n, body in _OBJECT.findall(content)}

    def refs(body: bytes, name: bytes) -> list[int]:
        found = re.search(rb"/" + name + rb"\s*(\[.*?\]|\d+\s+\d+\s+R)", body, re.S)
        return [int(n) for n in re.findall(rb"(\d+)\s+\d+\s+R", found.group(1))] if found else []

    root = [n for n, body in objects.items() if b"/Kids" in body and b"/Parent" not in body.partition(b"stream")[0]]
    pages, waiting, seen = [], root[-1:], set()
    while waiting:
        number = waiting.pop(0)
        if number in seen:
            continue
        seen.add(number)
        body = objects.get(number, b"")
        kids = refs(body, b"Kids")
        if kids:
            waiting = kids + waiting
        else:
            pages.append(b"\n".join(objects.get(n, b"") for n in refs(body, b"Contents")))
    return pages or [b"<<" + head + b">>stream\n" + body + b"\nendstream" for head, body in _STREAM.findall(content)]


def pdf_pieces(content: bytes) -> Iterator[tuple[int, str | None, bytes | None]]:
    """The content streams of each page: (page, None, stream)."""
    if not content.startswith(b"%PDF-"):
        raise UnreadableFile("not a PDF")
    if b"%%EOF" not in content[-64:]:
        raise UnreadableFile("truncated PDF")
    for page, body in enumerate(_page_texts(content)):
        for head, stream in _STREAM.findall(body):
            yield page, None, zlib.decompress(stream) if b"FlateDecode" in head else stream


def docx_pieces(content: bytes) -> Iterator[tuple[int, str | None, bytes | None]]:
    """The paragraphs: (0, text, None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        root = ElementTree.fromstring(z.read("word/document.xml"))
    for i, paragraph in enumerate(root.iter(f"{_W}p")):
        yield 0, "\n" * (i > 0) + "".join(t.text or "" for t in paragraph.iter(f"{_W}t")), None


def _ole_streams(content: bytes) -> dict[str, bytes]:
    """Streams of a compound file by name; those too short for sectors of their own are left out."""
    size = 1 << struct.unpack_from("<H", content, 30)[0]

    def sector(n: int) -> bytes:
        if (n + 2) * size > len(content):
            raise UnreadableFile("truncated DOC")
        return content[(n + 1) * size : (n + 2) * size]

    tables = [n for n in struct.unpack_from("<109I", content, 76) if n < _OLE_END]
    following = [n for table in tables for n in struct.unpack(f"<{size // 4}I", sector(table))]

    def chain(n: int) -> bytes:
        out = []
        while n < _OLE_END and len(out) <= len(following):
            out.append(sector(n))
            n = following[n]
        return b"".join(out)

    entries, streams = chain(struct.unpack_from("<I", content, 48)[0]), {}
    for at in range(0, len(entries), 128):
        length, kind = struct.unpack_from("<HB", entries, at + 64)
        first, total = struct.unpack_from("<II", entries, at + 116)
        if kind == 2 and total >= struct.unpack_from("<I", content, 56)[0]:
            streams[entries[at : at + length - 2].decode("utf-16-le")] = chain(first)[:total]
    return streams


def doc_pieces(content: bytes) -> Iterator[tuple[int, str | None, bytes | None]]:
    """The pieces of a legacy Word file in reading order, each in its own encoding: (0, text, None).

    Without a file table there is one: the UTF-16LE text after the header.
    """
    if not content.startswith(_OLE_MAGIC) or len(content) <= 512:
        raise UnreadableFile("not an OLE document")
    if struct.unpack_from("<H", content, 28)[0] != 0xFFFE:
        yield 0, content[512:].decode("utf-16-le").split("\x00", 1)[0], None
        return
    streams = _ole_streams(content)
    main = streams["WordDocument"]
    table = streams["1Table" if struct.unpack_from("<H", main, 10)[0] & 0x200 else "0Table"]
    at, _ = struct.unpack_from("<II", main, 0x1A2)
    while table[at] == 1:  # formatting that comes before the list of pieces
        at += 3 + struct.unpack_from("<H", table, at + 1)[0]
    count = (struct.unpack_from("<I", table, at + 1)[0] - 4) // 12
    starts = struct.unpack_from(f"<{count + 1}I", table, at + 5)
    for i in range(count):
        place = struct.unpack_from("<I", table, at + 5 + 4 * (count + 1) + 8 * i + 2)[0]
        length, narrow = starts[i + 1] - starts[i], bool(place & 0x40000000)
        begin = (place & 0x3FFFFFFF) // 2 if narrow else place
        text = main[begin : begin + length * (2 - narrow)].decode(*(("cp1252", "replace") if narrow else ("utf-16-le",)))
        yield 0, text.replace("\r", "\n"), None


UNPACKERS = {"pdf": pdf_pieces, "docx": docx_pieces, "doc": doc_pieces}


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for file, own, ext, content in batch[["file", "id", "ext", "content"]].itertuples(index=False, name=None):
            pieces, error = [], None if ext in UNPACKERS else "no_extractor"
            if error is None and content is None:
                error = "no_content"
            try:
                if error is None:
                    pieces = [(file, own, ext, page, i, text, stream, None)
                              for i, (page, text, stream) in enumerate(UNPACKERS[ext](bytes(content)))]
            except Exception as fault:  # one damaged file must not stop the others
                error = f"unreadable: {fault}"
            rows += pieces or [(file, own, ext, None, None, None, None, error)]
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"page_no": "Int32", "place": "Int32"})


def decoded(latin: Column) -> Column:
    """Text of bytes, given as one character each: UTF-8 if they are valid as such, else Windows-1252."""
    text = F.encode(latin, "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.translate(latin, "".join(map(chr, range(128, 160))), WINDOWS))


def string_text(string: Column) -> Column:
    """Text of a PDF string, which is written in hexadecimal or with escapes."""
    digits = F.regexp_replace(string, r"[<>\s]", "")
    even = F.concat(digits, F.when(F.length(digits) % 2 == 1, "0").otherwise(""))

    def plain(token: Column) -> Column:
        after, known = F.substring(token, 2, 9), F.create_map(*[F.lit(x) for pair in ESCAPES.items() for x in pair])
        return F.when(~token.startswith("\\"), token).when(after.rlike("^[0-7]"), F.char(F.conv(after, 8, 10).cast("bigint"))).otherwise(
            F.coalesce(known[after], after))

    tokens = F.regexp_extract_all(F.substring(string, F.lit(2), F.length(string) - 2), F.lit(r"(?s)\\[0-7]{1,3}|\\.|[^\\]+"), F.lit(0))
    return F.when(string.startswith("<"), decoded(F.decode(F.unhex(even), "ISO-8859-1"))).otherwise(
        decoded(F.array_join(F.transform(tokens, plain), "")))


def stream_text(stream: Column) -> Column:
    """The text that a PDF content stream shows; null if it shows none."""
    shown = F.regexp_extract_all(F.decode(stream, "ISO-8859-1"), F.lit(SHOWN), F.lit(0))
    lines = F.transform(shown, lambda s: F.when(s == "T*", "\n").otherwise(
        F.array_join(F.transform(F.regexp_extract_all(s, F.lit(STRING), F.lit(0)), string_text), "")))
    return F.when(F.size(shown) > 0, F.array_join(lines, ""))


def extract_pages(files: DataFrame) -> DataFrame:
    """(id, ext, content) -> (id, ext, page_no, text, error), one row per page with text or one error row per file."""
    numbered = files.select("id", "ext", "content").withColumn("file", F.monotonically_increasing_id())
    pieces = numbered.mapInPandas(_unpack, PIECES).withColumn("text", F.coalesce("text", stream_text(F.col("stream")))).drop("stream")
    in_order = F.array_sort(F.collect_list(F.when(F.col("text").isNotNull(), F.struct("place", "text"))))
    pages = pieces.groupBy("file", "id", "ext", "page_no").agg(in_order.alias("found"), F.max("error").alias("error"))
    joined = F.when(F.size("found") > 0, F.struct("page_no", F.array_join(F.col("found.text"), "").alias("text")))
    whole = pages.groupBy("file", "id", "ext").agg(F.collect_list(joined).alias("pages"), F.max("error").alias("error"))
    empty = F.array(F.lit(None).cast("struct<page_no:int,text:string>"))
    return whole.select("id", "ext", F.coalesce("error", F.when(F.size("pages") == 0, "no_text")).alias("error"), F.explode(
        F.when(F.size("pages") > 0, F.col("pages")).otherwise(empty)).alias("page")).select("id", "ext", "page.page_no", "page.text", "error")


def assemble_text(pages: DataFrame) -> DataFrame:
    """Concatenate each file's page texts in page order; any error wins."""
    per = pages.groupBy("id", "ext").agg(
        F.array_sort(F.collect_list(F.struct("page_no", "text"))).alias("_p"),
        F.max("error").alias("error"))
    return per.select("id", "ext", F.when(F.col("error").isNull(),
                                          F.array_join(F.transform("_p", lambda x: x["text"]), ""))
                      .alias("text"), "error")
