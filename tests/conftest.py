import os

import pytest
from pyspark.sql import SparkSession

TABLES = ("log_records", "log_lines", "offset_audit", "zk_offsets", "partition_bounds", "log_routes")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("logweave-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    from logweave.config import prepare_session

    prepare_session(session)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


def duck_views(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request):
    """A table folder and a DuckDB connection with its tables as views."""
    folder = data_dir(request.param)
    return folder, duck_views(folder)
