"""Fixture for capturing an operator's intermediate physical plans."""

import pytest

from songmart.storage.scratch import Scratch
from tests.support.plans import get_physical_plan


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each DataFrame that `Scratch.keep` materializes in the test."""
    plans, original_keep = [], Scratch.keep

    def record_plan_and_materialize(scratch, rows, *args):
        plans.append(get_physical_plan(rows))
        return original_keep(scratch, rows, *args)

    monkeypatch.setattr(Scratch, "keep", record_plan_and_materialize)
    return plans
