import os
from pathlib import Path

import pytest

from seamwise.session import build_session
from tests.builders import append_input_file
from tests.messy_tables import generate_messy_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test tables are too small to benefit from large memory pages or the optimising JIT compiler.
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy() -> dict[str, list[dict]]:
    return generate_messy_tables()


@pytest.fixture(scope="session")
def messy_dir(spark, messy, tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("messy tables")
    for table_name, records in messy.items():
        append_input_file(data_dir, table_name, records[::2])
        append_input_file(data_dir, table_name, records[1::2])
    return data_dir
