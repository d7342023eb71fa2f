"""Build and parse archived response file names: ``<supplier id>-<yyyyMMdd>-<HHmmss>.json``, in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, when

from fieldtally.functions.parsing import parse_time
from fieldtally.functions.times import format_utc

# Supplier ids can contain hyphens, so the id is everything before the trailing timestamp.
_ARCHIVE_NAME_PATTERN = r"(?:\A|/)([^/]+)-(\d{8}-\d{6})(?:\.json)?\z"


def archive_name(supplier_duns: Column, fetched_at: Column) -> Column:
    return concat(
        supplier_duns, lit("-"), format_utc(fetched_at, "yyyyMMdd-HHmmss"), lit(".json")
    )


def archived_at(file_key: str) -> Column:
    """Parse the fetch timestamp from a file name; null if the name does not match or the timestamp is invalid."""
    timestamp_sql = f"regexp_extract({file_key}, r'{_ARCHIVE_NAME_PATTERN}', 2)"
    return parse_time(
        f"regexp_replace({timestamp_sql}, '(....)(..)(..)-(..)(..)(..)', '$1-$2-$3 $4:$5:$6')"
    )


def archived_supplier(file_key: str) -> Column:
    """Extract the supplier id from a file name; null if ``archived_at`` is null."""
    return when(
        archived_at(file_key).isNotNull(),
        regexp_extract(file_key, _ARCHIVE_NAME_PATTERN, 1),
    )
