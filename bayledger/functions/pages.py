"""Extract parking regions from a centre's directions page."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    substr,
    substring,
    transform,
)

from bayledger.functions.binding import let

# Matches a region embedded in the page: its id, then a name that starts with the car park's letter.
REGION_PATTERN = (
    r'"parking_region_id":"([^"]+)","parking_region_name":"([A-F] - [^"]+)"'
)


def region_matches(page: Column) -> Column:
    """Extract every (region_id, region_name) in page order, scanning the page once."""
    return transform(
        regexp_extract_all(page, lit(REGION_PATTERN), 0),
        lambda match: struct(
            regexp_extract(match, REGION_PATTERN, 1).alias("region_id"),
            regexp_extract(match, REGION_PATTERN, 2).alias("region_name"),
        ),
    )


def extract_region_letter(region_name: Column) -> Column:
    """Extract the letter from a region name, e.g. ``A`` from ``A - North deck``."""
    return substring(region_name, 1, 1)


def extract_region_label(region_name: Column) -> Column:
    """Extract the label from a region name, e.g. ``North deck`` from ``A - North deck``."""
    return substr(region_name, lit(5))


def page_map(page: Column) -> Column:
    """Build a map from each region id on the page to the letter of its first match."""
    sorted_matches = sort_array(
        transform(
            region_matches(page),
            lambda match, pos: struct(
                match["region_id"].alias("region_id"),
                pos.alias("pos"),
                extract_region_letter(match["region_name"]).alias("letter"),
            ),
        )
    )

    def deduplicate_by_id(matches: Column) -> Column:
        return F.filter(
            matches,
            lambda m, i: ~m["region_id"].eqNullSafe(get(matches, i - 1)["region_id"]),
        )

    first_matches = let(sorted_matches, deduplicate_by_id)
    return map_from_entries(
        transform(first_matches, lambda m: struct(m["region_id"], m["letter"]))
    )
