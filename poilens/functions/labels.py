"""Chain labels derived from the free-form tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_tag_key(key: str, tags="tags") -> Column:
    """True when the tag map holds ``key``, whatever its value; a null map is false."""
    tags = F.col(tags) if isinstance(tags, str) else tags
    return F.coalesce(F.map_contains_key(tags, F.lit(key)), F.lit(False))


def brand_label(tags="tags") -> Column:
    """A venue is a chain when its tags carry a ``brand`` key.

    A null or empty brand value still counts; ``brand:wikidata`` alone does not.
    """
    return has_tag_key("brand", tags)
