import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="transitlake-tests-")
    session = (SparkSession.builder.master("local[4]").appName("transitlake-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", checkpoint)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _key(t):
    return tuple((v is None, 0 if v is None else v) for v in t)


def sort_rows(rows):
    """Rows sorted with nulls last, values compared by their own type."""
    return sorted(rows, key=_key)


def rows_of(df, cols=None):
    """Rows as sorted tuples, for order-insensitive comparison."""
    cols = cols or df.columns
    return sort_rows(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def same_rows(a, b):
    """Whether two DataFrames hold the same multiset of rows, matching columns by name."""
    return rows_of(a, a.columns) == rows_of(b, a.columns)
