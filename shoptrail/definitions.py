"""Reference SQL definitions of the results, in DuckDB's dialect.

Each file in a package's ``sql`` folder defines the expected output of the function with the same
name. The queries favour clarity over scalability. Tests validate the Spark code against them.
"""

from importlib.resources import files

_PACKAGES = ("plans", "jobs", "streaming")


def load_sql_definitions() -> dict[str, str]:
    """Load all reference queries by name, each one statement over views named after the inputs."""
    return {
        file.name.removesuffix(".sql"): with_input_ctes(file.read_text("utf-8"))
        for package in _PACKAGES
        for file in sorted((files("shoptrail") / package / "sql").iterdir(), key=str)
    }


def with_input_ctes(query: str) -> str:
    """Prepend the shared input CTEs (``actions``, ``page_views``, ``clicks``, etc.) to a query."""
    input_ctes = (
        files("shoptrail.sources").joinpath("sql/parsed_inputs.sql").read_text("utf-8")
    )
    return f"{input_ctes}SELECT * FROM (\n{query}\n)"
