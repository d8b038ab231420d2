import pytest

from epipanel.llm import tables
from epipanel.operators import joins


@pytest.fixture
def salted_joins(monkeypatch):
    """Force the large-table join strategy on small tables: disable the broadcast hint and salt hot keys."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 1)
