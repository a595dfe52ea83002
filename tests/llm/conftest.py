import pytest

from tests.builders import LARGE_SCALE_CONF


@pytest.fixture(autouse=True)
def two_partitions(configure):
    """Use two shuffle partitions to cover multi-partition behavior while limiting per-task Python overhead."""
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def as_if_huge(configure):
    configure(LARGE_SCALE_CONF)
