import pytest

from statloom.session import build_session
from statloom.workspace import create_local_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession that keeps small tables in multiple partitions and uses a time zone with midnight DST transitions."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, *records: create_local_df(spark, records, schema)
