import pytest

from returnlens.llm import tables


@pytest.fixture
def as_if_large(configure, spread_out, monkeypatch) -> None:
    """Force the large-table code paths: multiple partitions and shuffle joins."""
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 3)
