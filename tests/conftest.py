"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epiloom.plans.sql import load_statement
from epiloom.session import get_local_session
from epiloom.sources.tables import SCHEMAS
from tests.comparing import connect_duckdb
from tests.odd_rows import write_tables_with_edge_cases


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run the whole-table tests on this folder of TEST_DATA_DIR, such as sf0.1",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, test_data, tmp_path_factory) -> str:
    """Return the path of the ``--tables`` dataset, or by default the smallest dataset with edge cases added."""
    if dataset := request.config.getoption("--tables", default=None):
        return str(test_data / dataset)
    folder = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(test_data / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def stated(data_dir):
    """Return a function that runs a named reference query on ``data_dir`` and returns its rows as dictionaries."""
    connection = connect_duckdb(data_dir)
    return (
        lambda name: connection.sql(load_statement(name)).to_arrow_table().to_pylist()
    )


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples, given a schema or an input table name."""

    def build_df(schema: str, *rows: tuple):
        struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
        table = pa.Table.from_pylist(
            [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
        )
        return spark.createDataFrame(table, struct)

    return build_df
