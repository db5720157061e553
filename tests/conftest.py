import os
import tempfile

import pytest

from stagewise.session import build_session

TABLES = ("job_postings", "candidate_listing", "candidate_records", "stage_activities",
          "resume_texts", "resume_files", "api_pages", "sync_progress", "sync_cursor")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="stagewise-test-")
    s = build_session("local[4]", app="stagewise-tests",
                      **{"spark.sql.shuffle.partitions": "4",
                         "spark.checkpoint.dir": ckpt,
                         "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")
