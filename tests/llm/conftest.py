"""Fixtures for the training-data tests."""

import pytest

from batchload.llm import key_filter


@pytest.fixture
def overfull_filters(monkeypatch: pytest.MonkeyPatch) -> None:
    """Saturate the key filters to simulate the high false-positive rate of a very large corpus."""
    monkeypatch.setattr(key_filter, "MAX_FILTER_BYTES", 8)
