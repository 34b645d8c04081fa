"""Read physical plans as text."""

import contextlib
import io

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def get_physical_plan(query: DataFrame | StreamingQuery) -> str:
    """Return the physical plan, or the final adaptive plan if the query has already run."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        query.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]
