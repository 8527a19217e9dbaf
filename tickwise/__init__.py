"""tickwise: Spark-native analytics over compute-cluster workload traces.

The input is a trace with one row per task-instance run (job, task, machine,
start and end tick, CPU and memory use).  The library builds task and job
reports, finds stragglers, derives cluster-wide and per-machine CPU load
series, detects and ranks load peaks, estimates machine core counts and
groups instances into resource profiles with seeded k-means.

Every analysis is a function from DataFrames to a DataFrame, built from
Spark's own expressions so that Catalyst can push filters into the scan,
prune columns and plan partial aggregation.

Sub-packages:
    sources    reading traces, raw trace lines and seed centroids; writing reports
    functions  column expressions shared by the operators (parsing, exact sums, formats)
    operators  the analyses themselves
    plans      ready-made analyses over a folder of tables, and command-line jobs
    streaming  the reports kept current while trace records stream in
"""
