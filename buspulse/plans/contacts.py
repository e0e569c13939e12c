"""Updates and filters on the JSON records of the contacts feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from buspulse.operators.contacts import decode_contacts, increment_tel
from buspulse.sources.folders import resolve_output_folder
from buspulse.sources.outputs import AppendTable
from buspulse.sources.tables import read_table

_UPDATED_COLUMNS = ("seq_no", "contact_id", "tel", "info")


def contact_tel_update(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Increment ``tel`` in each record, leaving the other fields unchanged.

    Corrupt records and records without an integer ``tel`` are written to ``quarantine``.
    """
    decoded_df = decode_contacts(read_table(spark, tables, "contacts"))
    reason = (
        when(col("is_object"), "no_integer_tel").otherwise("corrupt").alias("reason")
    )
    rejected_df = decoded_df.filter("tel is null").select(
        "seq_no", "contact_id", reason, "info"
    )
    AppendTable(resolve_output_folder(spark, output) / "quarantine").insert_missing(
        rejected_df, ["seq_no"]
    )
    return increment_tel(decoded_df).select(*_UPDATED_COLUMNS)


def contact_update_by_id(
    spark: SparkSession, tables: str, contact_id: int = 1
) -> DataFrame:
    """Increment ``tel`` in one contact's records. The id filter is pushed down to the scan, before parsing."""
    contact_df = read_table(spark, tables, "contacts").filter(
        col("contact_id") == contact_id
    )
    return increment_tel(decode_contacts(contact_df)).select(*_UPDATED_COLUMNS)


def contact_country_filter(
    spark: SparkSession, tables: str, country_part: str = "China"
) -> DataFrame:
    """Return the records whose country contains ``country_part``, flattened and with ``tel`` incremented."""
    updated_df = increment_tel(decode_contacts(read_table(spark, tables, "contacts")))
    matching_df = updated_df.filter(col("addr.country").contains(country_part))
    return matching_df.select(
        "seq_no", "contact_id", "name", "tel", "addr.country", "addr.city"
    )
