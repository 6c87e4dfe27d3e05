import os
import tempfile

import pytest

from ledgerline.session import build_session

# Rows made up for the tests: copies, near copies, shared lines, odd white space and nulls.
LINE = "This line is shared by several documents here."
BODY = " ".join(f"word{i}" for i in range(120))
ROWS = [
    (1, BODY + "\n" + LINE), (2, BODY + "\n" + LINE), (3, BODY.replace("word7 ", "other ") + "\n" + LINE), (4, LINE.upper() + "\n" + LINE),
    (5, None), (6, ""), (7, "  \n\t "), (8, "two words"), (9, "Two  WORDS"), (10, "a b c"), (11, "a b c a b c a b c a b c\n" * 30),
    (12, "no-break space 　 café \x1c é <|endoftext|> don't 12345 $$$"), (13, "x" * 5000), (None, BODY), (14, "intro " + BODY + " outro"),
    (15, " ".join(f"long{i % 997}" for i in range(30000))), (2, BODY + "\n" + LINE),
]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="llm-tests-"))
    yield session


@pytest.fixture(scope="session")
def rows():
    return ROWS


@pytest.fixture(scope="session")
def documents(spark):
    """The rows with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(d, t, k, "x") for k, (d, t) in enumerate(ROWS)], "doc_id long, text string, n_words int, carried_text string") \
        .withColumnsRenamed({"carried_text": "doc"})


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
