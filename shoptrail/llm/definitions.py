"""DuckDB SQL definitions of the corpus reports that can be expressed in plain SQL."""

from importlib.resources import files

EXACT_COPY_GROUPS = (files(__package__) / "sql/exact_copy_groups.sql").read_text(
    "utf-8"
)
