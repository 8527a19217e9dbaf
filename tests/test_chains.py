"""Critical paths against every chain listed one by one, and the table of all figures."""

import random

from tests.conftest import trace_from_csv
from tests.test_golden import GOLDEN
from tickwise.operators.chains import critical_path, dependency_waits, longest_chains, numbers
from tickwise.plans.overview import build_reports


def test_task_numbers():
    assert numbers("R5_1_2") == (5, {1, 2}) and numbers("M03_3_7_2") == (3, {2})
    for name in ("task_ab", "m3", "M3_", "MM3", "M", "", "M3_x", "M٣"):
        assert numbers(name) == (None, set())


def test_chains_equal_enumeration():
    rng = random.Random(6)
    for _ in range(60):
        names = ["task_x"]
        for n in range(1, rng.randint(2, 8)):
            for letter in rng.sample("MRJ", rng.randint(1, 2)):
                names.append("_".join([f"{letter}{n}", *map(str, rng.sample(range(1, 9), rng.randint(0, 3)))]))
        durations = [rng.randint(0, 9) for _ in names]
        parsed = [numbers(n) for n in names]
        chains = [[i] for i in range(len(names))]
        for chain in chains:
            chains += [[*chain, i] for i, (_, before) in enumerate(parsed) if parsed[chain[-1]][0] in before]
        lengths = [(chain, sum(durations[i] for i in chain)) for chain in chains]
        until, through = longest_chains(names, durations)
        assert until == [max(total for chain, total in lengths if chain[-1] == i) for i in range(len(names))]
        assert through == [max(total for chain, total in lengths if i in chain) for i in range(len(names))]


def test_critical_path(spark):
    trace = trace_from_csv(
        spark,
        "a,M1,j,ok,1,11,m,1,1,1,1\nb,M2,j,ok,1,4,m,1,1,1,1\nc,R3_1_2,j,ok,11,16,m,1,1,1,1\nd,R4_2,j,ok,5,,m,1,1,1,1\ne,M1,k,ok,1,2,m,1,1,1,1",
    )
    assert sorted(tuple(r) for r in critical_path(trace).collect()) == [
        ("j", "M1", 10, 10, 15, 0, True),
        ("j", "M2", 3, 3, 15, 7, False),
        ("j", "R3_1_2", 5, 15, 15, 0, True),
        ("j", "R4_2", 0, 3, 15, 12, False),
        ("k", "M1", 1, 1, 1, 0, True),
    ]
    assert critical_path(trace.limit(0)).collect() == []


def test_waits(spark):
    runs = [("M1", 0, 10), ("R01", 0, 10), ("M2", 0, 7), ("R10_2_1_01_12", 12, 15), ("J3_2", 5, 6), ("R4_9", 1, 2), ("J5_11", 1, 2)]
    runs += [("task_1", 0, 90), ("M9", 5, 0), (f"R{10**30}_10_2", 15, 16)]
    lines = [f"i,{task},j,ok,{start},{end},m,1,1,1,1" for task, start, end in runs]
    trace = trace_from_csv(spark, "\n".join([*lines, lines[0], "i,M2,k,ok,1,99,m,1,1,1,1"]))
    assert sorted(tuple(r) for r in dependency_waits(trace).collect()) == [
        ("j", "J3_2", 1, "M2", 7, 5, -2),
        ("j", f"R{10**30}_10_2", 2, "R10_2_1_01_12", 15, 15, 0),
        ("j", "R10_2_1_01_12", 3, "M1", 10, 12, 2),
    ]
    assert dependency_waits(trace.limit(0)).collect() == []


def test_all_figures(spark):
    reports = build_reports(trace_from_csv(spark, GOLDEN), [(2.0, 10.0, 1.0), (2.0, 30.0, 1.0)], iterations=2)
    rows = {(r.report, r.subject, r.item, r.measure): r.value for r in reports.figures().collect()}
    assert rows["tasks", "j1", "t1", "straggler_count"] == 1.0 and rows["jobs", "j2", "", "instance_count"] == 5.0
    assert rows["peaks", "9", "", "usage"] == 100.0 and rows["machines", "m1", "", "cores"] == 3.0
    assert ("centroids", "1", "0", "point_count") in rows
    assert {key[0] for key in rows} == {"tasks", "jobs", "peaks", "machines", "centroids"}
