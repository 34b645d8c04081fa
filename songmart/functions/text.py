"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index


def extract_street(address: str) -> Column:
    """Return the part of the address before the first space.

    The mart calls this `street`, although it is usually a house number.
    """
    return substring_index(address, " ", 1)
