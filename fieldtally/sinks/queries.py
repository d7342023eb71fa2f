"""Archive round-trip query over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.schemas import RECEIPTS
from fieldtally.scratch import new_scratch_path
from fieldtally.sinks import archive
from fieldtally.sources.responses import paginate_receipts
from fieldtally.sources.tables import read_table


def receipt_archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivered receipts to a new scratch archive and return one row per archived response."""
    archive_dir = new_scratch_path(spark, "archive")
    archive.write_archive(
        paginate_receipts(read_table(spark, data_dir, RECEIPTS)), archive_dir
    )
    return archive.list_responses(archive.read_pages(spark, archive_dir))
