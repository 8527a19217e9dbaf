"""Upserted reports equal reports recomputed over all rows, and reruns change nothing."""

import pytest

from tests.conftest import trace_from_csv
from tickwise.operators import capacity, jobs, tasks
from tickwise.streaming.stores import JobReportStore, MachineCoresStore, TaskReportStore

OLD = """
i1,t1,j1,ok,10,14,m1,10,50,1,2
i2,t1,j1,ok,11,13,m1,20,60,1,2
i3,t2,j1,ok,20,22,m2,70,100,2,3
i4,t1,j2,ok,30,31,m1,80,201,4,5
i5,t9,j9,ok,5,6,m1,1,1,1,1
"""

# New lines touch task (j1, t1), add task (j3, t1) and an invalid row of (j2, t5).
NEW = """
n1,t1,j1,ok,10,30,m1,10,50,1,2
n2,t1,j3,ok,1,2,m1,10,50,1,2
n3,t5,j2,ok,9,,m1,1,1,1,1
"""


def bag(df):
    return sorted(tuple(r) for r in df.collect())


STORES = [(TaskReportStore, tasks.task_list), (JobReportStore, jobs.job_list), (MachineCoresStore, capacity.machine_cores)]


@pytest.mark.parametrize("store_cls, batch", STORES)
def test_upsert_equals_recompute(spark, tmp_path, store_cls, batch):
    old, new = trace_from_csv(spark, OLD), trace_from_csv(spark, NEW)
    store = store_cls(spark, str(tmp_path / "store"))
    assert bag(store.read()) == []
    store.add(old, "old")
    assert bag(store.read()) == bag(batch(old))
    store.add(new, "new")
    expected = bag(batch(old.unionByName(new)))
    assert bag(store.read()) == expected
    # A rerun of the same delivery after a stop gives the same table.
    store.add(new, "new")
    assert bag(store.read()) == expected
    store.compact(replaceable=["new"])
    assert bag(store.read()) == expected
    # A smaller delivery under the same name replaces all of the larger one.
    store.add(new.limit(0), "new")
    assert bag(store.read()) == bag(batch(old))
    store.compact()
    store.add(new, "new")
    assert bag(store.read()) == expected


def test_untouched_rows_are_not_rewritten(spark, tmp_path):
    store = TaskReportStore(spark, str(tmp_path / "store"))
    store.add(trace_from_csv(spark, OLD), "old")
    before = {p: p.read_bytes() for p in (tmp_path / "store" / "report").rglob("part-*")}
    store.add(trace_from_csv(spark, NEW), "new")
    after = set((tmp_path / "store" / "report").rglob("part-*"))
    assert before and all(p.read_bytes() == data for p, data in before.items())
    new = spark.read.parquet(*{str(p.parent) for p in after - before.keys()})
    assert sorted((r.job_name, r.task_name) for r in new.collect()) == [("j1", "t1"), ("j3", "t1")]


def test_stopped_addition_leaves_the_report(spark, tmp_path, monkeypatch):
    store = JobReportStore(spark, str(tmp_path / "store"))
    store.add(trace_from_csv(spark, OLD), "old")
    expected = bag(store.read())

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "_write_state", stop)
    with pytest.raises(RuntimeError):
        store.add(trace_from_csv(spark, NEW), "new")
    assert bag(JobReportStore(spark, str(tmp_path / "store")).read()) == expected
