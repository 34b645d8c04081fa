"""DataFrame definitions for the star schema: valid sales, dimensions, the fact table and views."""
