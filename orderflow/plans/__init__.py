"""Whole jobs: ``job(spark, folder, ...)`` reads the order tables in ``folder``
and returns the job's result as a DataFrame.  Jobs that write outputs do so
under a fresh run folder inside ``spark.checkpoint.dir`` and return what
they read back."""

from importlib import resources


def result_sql(name: str) -> str:
    """DuckDB SQL stating the result of job ``name`` over the tables as views.

    The statements use the fixed clock ``2024-10-05 15:04:05`` UTC wherever a
    job stamps history entries.
    """
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    """Names of the jobs whose result has SQL."""
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
