"""Job definitions. Each job reads its input, processes it and returns the result as a DataFrame.

Every job is called as ``job(spark, source)``, where ``source`` is a folder of Parquet tables or an
``Inputs`` that lists raw files. Jobs that write data also take ``output``, a folder in which they
create or overwrite only tables and files with fixed names. If it is omitted, they write to a new
folder under ``spark.checkpoint.dir``.
"""

from importlib import resources


def get_reference_sql(job: str) -> str:
    """Return a job's independent reference implementation in DuckDB SQL. Not every job has one."""
    return (resources.files(__name__) / "sql" / f"{job}.sql").read_text()
