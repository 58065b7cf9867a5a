import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from spindex.session import build_session
    session = build_session("local[8]", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            session.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="spindex-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="spindex-t-")


SAMPLE_DOCS = [
    ("f0.txt", "all of which are confused"),
    ("f1.txt", "copyright notice is"),
    ("f2.txt", "Project Gutenberg Etexts\ncopyright\ncopyright"),
]

GOLDEN_INDEX_TEXT = (
    "('confus', [('f0.txt', [0])])\n"
    "('copyright', [('f1.txt', [0]), ('f2.txt', [3, 4])])\n"
    "('etext', [('f2.txt', [2])])\n"
    "('gutenberg', [('f2.txt', [1])])\n"
    "('notic', [('f1.txt', [1])])\n"
    "('project', [('f2.txt', [0])])\n"
)


@pytest.fixture(scope="session")
def sample_docs(spark):
    return spark.createDataFrame(SAMPLE_DOCS, "doc_id string, text string")
