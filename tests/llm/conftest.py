"""Extends `at_scale` to also disable the corpus operators' row-count-based broadcasts."""

import pytest

from reelmine.llm import frames


@pytest.fixture
def at_scale(at_scale, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
