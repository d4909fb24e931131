"""Fixtures that force small inputs through the code paths for very large datasets."""

import pytest

from escale.llm import joins


@pytest.fixture
def nothing_is_small(monkeypatch, configure):
    """Disable broadcast joins and lower the hot-key threshold to five rows."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
