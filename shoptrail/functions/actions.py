"""Column expressions for classifying rows of the action table.

A row can have click, order and pay fields set together. Only the first matching type, in that
order, applies. A missing click id is stored as -1 or null. The predicates never return null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from shoptrail.functions.text import not_blank

NO_ID = -1


def has_id(col_name: str) -> Column:
    """Return whether a click id is neither null nor the ``NO_ID`` sentinel."""
    return col(col_name).isNotNull() & (col(col_name) != NO_ID)


def id_or_null(col_name: str) -> Column:
    """Replace the ``NO_ID`` sentinel with null in a click id column."""
    return when(has_id(col_name), col(col_name))


def is_search() -> Column:
    """Return whether the row has a search keyword, regardless of its other action types."""
    return not_blank("search_keyword")


def is_click() -> Column:
    """Return whether the row is a category click."""
    return has_id("click_category_id")


def is_order() -> Column:
    """Return whether the row lists ordered categories and is not a click."""
    return not_blank("order_category_ids") & ~is_click()


def is_pay() -> Column:
    """Return whether the row lists paid categories and is neither a click nor an order."""
    return (
        not_blank("pay_category_ids") & ~is_click() & ~not_blank("order_category_ids")
    )
