"""The fixed eleven-column instance trace and the names used across the library."""

from pyspark.sql import types as T

#: Trace columns in file order: the raw trace is headerless and positional.
TRACE_COLUMNS = [
    "instance_name",
    "task_name",
    "job_name",
    "status",
    "start_time",
    "end_time",
    "machine_id",
    "cpu_avg",
    "cpu_max",
    "mem_avg",
    "mem_max",
]

ID_COLUMNS = ["instance_name", "task_name", "job_name", "machine_id"]
TIME_COLUMNS = ["start_time", "end_time"]
METRIC_COLUMNS = ["cpu_avg", "cpu_max", "mem_avg", "mem_max"]

TRACE_SCHEMA = T.StructType(
    [
        T.StructField("instance_name", T.StringType()),
        T.StructField("task_name", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.LongType()),
        T.StructField("end_time", T.LongType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("cpu_avg", T.DoubleType()),
        T.StructField("cpu_max", T.DoubleType()),
        T.StructField("mem_avg", T.DoubleType()),
        T.StructField("mem_max", T.DoubleType()),
    ]
)

#: Raw delivered lines: one headerless CSV line per row, identified by file and line number.
TRACE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

#: A task is scoped to its job.
TASK_KEY = ["job_name", "task_name"]
