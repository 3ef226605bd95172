from typing import NamedTuple

import pytest

from tillwatch.sources import scratch


class Step(NamedTuple):
    label: str
    plan: str
    size: int


@pytest.fixture
def checkpoints(monkeypatch):
    """Record the label, physical plan and row count of each checkpoint the operators write."""
    steps, original_store = [], scratch._stored

    def store_and_record(df, path):
        stored_df = original_store(df, path)
        plan = df._jdf.queryExecution().sparkPlan().toString()
        steps.append(Step(path.name.rpartition("-")[0], plan, stored_df.count()))
        return stored_df

    monkeypatch.setattr(scratch, "_stored", store_and_record)
    return steps
