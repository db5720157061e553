"""Long chains, damaged files, newly landed data and many batches."""

import io
import os
import shutil
import zipfile

from stagewise.operators.changelog import batch_names
from stagewise.operators.extract import extract_pages
from stagewise.operators.graph import connected_components, link_components
from stagewise.plans import funnel


def test_long_chain_is_one_component(spark):
    chain = spark.range(700).selectExpr("id", "explode(array(id, id + 1)) key")
    assert {r.cluster_id for r in connected_components(chain).collect()} == {0}


def test_hub_and_lone_links(spark):
    links = spark.createDataFrame([(0, i) for i in range(1, 50)] + [(100, 101), (7, 7), (None, 3), (200, 200)], "a int, b int")
    found = {r.node: r.component for r in link_components(links).collect()}
    assert found == {**dict.fromkeys(range(50), 0), 100: 100, 101: 100, 200: 200}


def test_damaged_file_gives_an_error_row(spark):
    whole = io.BytesIO()
    with zipfile.ZipFile(whole, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("word/document.xml", "<a>" + "text " * 500 + "</a>")
    broken = bytearray(whole.getvalue())
    broken[60:80] = b"\xff" * 20  # deliberately corrupted compressed part
    rows = [("bad", "docx", bytes(broken)), ("bare", "docx", whole.getvalue())]
    found = {r.id: r.error for r in extract_pages(spark.createDataFrame(rows, "id string, ext string, content binary")).collect()}
    assert found["bad"].startswith("unreadable") and found["bare"] == "no_text"


def test_batches_are_in_numeric_order(spark, tmp_path):
    for batch in (2, 9, 10, 11):
        (tmp_path / f"batch={batch}").mkdir()
    assert batch_names(spark, str(tmp_path)) == ["2", "9", "10", "11"]


def test_landed_change_is_seen_in_the_same_session(spark, sf001, tmp_path):
    folder = str(tmp_path / "landed")
    shutil.copytree(sf001, folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)
    before = funnel.terminal_events(spark, folder).count()
    details = spark.read.parquet(f"{sf001}/candidate_records.parquet")
    details.where("false").coalesce(1).write.parquet(str(tmp_path / "none"))
    part = next((tmp_path / "none").glob("part-*.parquet"))
    shutil.copyfile(part, f"{folder}/candidate_records.parquet")
    assert before > 0 and funnel.terminal_events(spark, folder).count() == 0
