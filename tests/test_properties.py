"""Properties that have no SQL statement: restarts, replays, batch splits,
brute-force similarity, extraction and JSON round trips, failure isolation."""

import io
import itertools
import os
import tempfile
import zipfile

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from stagewise.operators.extract import assemble_text, extract_pages
from stagewise.plans import sync, text
from stagewise.plans.common import Funnel
from stagewise.streaming import stores
from tests.compare import spark_rows


def _split_copy(src: str, name: str, parts: int) -> str:
    """Copy one landed table into ``parts`` files of a new folder, in order."""
    out = tempfile.mkdtemp(prefix=f"split-{name}-")
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    return out


def test_detail_stream_restart_matches_batch(spark, sf001):
    folder = _split_copy(sf001, "candidate_records", 5)
    state = tempfile.mkdtemp(prefix="detail-stream-")
    stream = stores.read_stream(spark, folder, max_files=1)
    stores.land_stream(stream, state, stop_after_batches=2)
    stream = stores.read_stream(spark, folder, max_files=1)
    stores.land_stream(stream, state)
    got = stores.detail_store_view(spark.read.parquet(os.path.join(state, "log")))
    want = sync.store_view(Funnel(spark, sf001).read("candidate_records"))
    assert spark_rows(got) == spark_rows(want)


def test_listing_stream_replay_of_all_batches_is_harmless(spark, sf001):
    folder = _split_copy(sf001, "candidate_listing", 3)
    state = tempfile.mkdtemp(prefix="listing-stream-")
    stores.land_stream(stores.read_stream(spark, folder, max_files=1), state)
    first = spark_rows(stores.listing_view(spark.read.parquet(os.path.join(state, "log"))))
    stores.land_stream(stores.read_stream(spark, folder, max_files=1), state)
    again = spark_rows(stores.listing_view(spark.read.parquet(os.path.join(state, "log"))))
    assert first == again


def test_store_upsert_is_order_and_split_invariant(spark, sf001):
    records = Funnel(spark, sf001).read("candidate_records")
    whole = spark_rows(sync.store_view(records))
    halves = records.randomSplit([0.5, 0.5], seed=3)
    store = tempfile.mkdtemp(prefix="store-")
    for i, part in enumerate(reversed(halves)):
        sync.write_batch(part, os.path.join(store, "log"), f"b{i}")
    sync.write_batch(halves[0], os.path.join(store, "log"), "b1")  # replay of one batch
    assert spark_rows(sync.store_view(spark.read.parquet(os.path.join(store, "log")))) == whole


def test_candidate_sync_rerun_resumes_without_duplicates(spark, sf01):
    state = tempfile.mkdtemp(prefix="sync-")
    first = sync.candidate_sync(spark, sf01, n=20, state=state)
    rows = first.collect()
    assert len(rows) == 20 and len({r["new_cursor"] for r in rows}) == 1
    second = sync.candidate_sync(spark, sf01, n=20, state=state).collect()
    failed = {(r["id"], r["updated_at"]) for r in rows if r["outcome"] == "failed"}
    again = {(r["id"], r["updated_at"]) for r in rows} & {(r["id"], r["updated_at"]) for r in second}
    assert again <= failed
    done = spark.read.parquet(os.path.join(state, "progress"))
    assert done.count() == done.select("id", "updated_at").distinct().count()


def test_changed_candidates_never_returns_processed_versions(spark, sf01):
    f = Funnel(spark, sf01)
    picked = sync.changed_candidates(spark, sf01)
    seen = f.read("sync_progress").select("id", "updated_at")
    assert picked.join(seen, ["id", "updated_at"]).count() == 0


def _brute_force_pairs(base, threshold):
    docs = {}
    for r in pq.read_table(os.path.join(base, "resume_texts.parquet")).to_pylist():
        if r["resume"] and (r["id"] not in docs or r["resume"] > docs[r["id"]]):
            docs[r["id"]] = r["resume"]
    sets = {}
    for k, v in docs.items():
        toks = regex.findall(r"[\p{L}\p{N}]+", v.lower())
        sets[k] = ({" ".join(toks)} if len(toks) < 5
                   else {" ".join(toks[i:i + 5]) for i in range(len(toks) - 4)})
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        j = inter / (len(sets[a]) + len(sets[b]) - inter)
        if j >= threshold:
            out[(a, b)] = j
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_near_duplicates_match_brute_force(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r["id_a"], r["id_b"]): r["similarity"]
           for r in text.resume_near_duplicates(spark, base).collect()}
    must = _brute_force_pairs(base, 0.7)
    allowed = _brute_force_pairs(base, 0.5)
    assert set(must) <= set(got) <= set(allowed)
    for k, v in got.items():
        assert abs(v - allowed[k]) < 1e-9


def _docx(paragraphs):
    body = "".join(f"<w:p><w:r><w:t>{p}</w:t></w:r></w:p>" for p in paragraphs)
    xml = ('<?xml version="1.0" encoding="UTF-8"?><w:document xmlns:w="http://schemas.'
           f'openxmlformats.org/wordprocessingml/2006/main"><w:body>{body}</w:body></w:document>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", xml)
    return buf.getvalue()


def _pdf(*streams):
    """Made-up one-page file for each content stream."""
    objects = b"".join(b"%d 0 obj\n<< /Length 1 >>\nstream\n%s\nendstream\nendobj\n" % (i, s) for i, s in enumerate(streams, 1))
    return b"%PDF-1.4\n" + objects + b"%%EOF\n"


def test_extractors_round_trip_text(spark):
    # made-up résumé lines for the test
    doc = bytes.fromhex("d0cf11e0a1b11ae1") + b"\x00" * 504 + "Texto é".encode("utf-16-le")
    shown = rb"BT (Ol\303\241 \(x\)\n) Tj T* [(A) -20 <42e9> (\\c\q)] TJ (\200) Tj ET"
    files = {"docx": (_docx(["Olá mundo", "", "Engenharia"]), ["Olá mundo\n\nEngenharia"]), "doc": (doc, ["Texto é"]),
             "pdf": (_pdf("BT (Olá) Tj ET".encode(), b"no text", shown), ["Olá", "Olá (x)\n\nABé\\cq€"])}
    frame = spark.createDataFrame([(ext, ext, content) for ext, (content, _) in files.items()], "id string, ext string, content binary")
    rows = sorted(extract_pages(frame).collect(), key=lambda r: r.page_no)
    assert {ext: [r.text for r in rows if r.ext == ext] for ext in files} == {ext: texts for ext, (_, texts) in files.items()}
    assert assemble_text(extract_pages(frame)).where("ext = 'pdf'").first().text == "".join(files["pdf"][1])


def test_unreadable_files_become_error_rows(spark):
    # deliberately corrupted attachment bytes, made up for the test
    rows = [("a", "docx", _docx(["ok"])), ("b", "docx", b"PK\x03\x04broken"),
            ("c", "pdf", b"%PDF-1.4\n1 0 obj\n<< >>\nstream\nBT (cut"), ("d", "rtf", b"{\\rtf1}"),
            ("e", "pdf", None)]
    df = spark.createDataFrame(rows, "id string, ext string, content binary")
    out = {r["id"]: r for r in assemble_text(extract_pages(df)).collect()}
    assert out["a"]["text"] == "ok" and out["a"]["error"] is None
    assert out["b"]["text"] is None and out["b"]["error"].startswith("unreadable")
    assert out["c"]["error"].startswith("unreadable")
    assert out["d"]["error"] == "no_extractor"
    assert out["e"]["error"] == "no_content"


def test_balanced_next_date_equals_window_form(spark, sf01):
    from stagewise.operators.temporal import with_next_date, with_next_date_window

    flow = funnel_flow = Funnel(spark, sf01).flow
    # made-up extra events: several on one day, null times and an id-less tie
    extra = flow.limit(40).withColumn("activity_id", F.lit(None).cast("string"))
    events = funnel_flow.unionByName(extra.withColumn("branch", F.lit(3)))
    a = spark_rows(with_next_date(events), ["uuid", "branch", "activity_id", "max_date"])
    b = spark_rows(with_next_date_window(events), ["uuid", "branch", "activity_id", "max_date"])
    assert a == b
