"""Jobs, reports and audits exposed as functions of (spark, data_dir) that return a DataFrame.

`data_dir` is a read-only staging location. Jobs here are dry runs: they write to scratch storage
and return the stored output. Use `cupcast.plans` to run the same jobs against persistent
locations.

For queries with an exactly reproducible result, `sql/` holds equivalent plain SQL for DuckDB.
"""

from importlib.resources import files

# The sample tables use fictional countries, so their corrupted name needs its own repair mapping.
SAMPLE_REPAIRS = {"Tesa%o": "Tesaçao"}


def get_equivalent_sql(query_name: str) -> str:
    """Return the SQL equivalent of `query_name`, reading from views named after the staged tables.

    Surrogate keys are omitted where their values are arbitrary.
    """
    shared_sql, query_sql = (
        files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
        for name in ("shared_definitions", query_name)
    )
    return f"{shared_sql}\nSELECT * FROM (\n{query_sql})"
