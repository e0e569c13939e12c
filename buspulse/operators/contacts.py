"""Decoding and updating of JSON records from the address book feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from buspulse.functions.json_text import decode_json, set_json_field
from buspulse.schemas import CONTACT_INFO

_MAX_TEL = 9_999_999_999


def decode_contacts(contacts: DataFrame) -> DataFrame:
    """Add ``is_object``, ``name``, ``addr`` and ``tel``, which is null unless it is an integer of up to ten digits."""
    tel = col("tel")
    decoded = decode_json(contacts, "info", CONTACT_INFO)
    return decoded.withColumn("tel", when(tel.between(-_MAX_TEL, _MAX_TEL), tel))


def increment_tel(decoded: DataFrame) -> DataFrame:
    """Increment ``tel`` by one in both the column and the ``info`` JSON, dropping contacts where it is null."""
    incremented = decoded.filter("tel is not null").withColumn("tel", col("tel") + 1)
    return incremented.withColumn(
        "info", set_json_field(col("info"), "tel", col("tel"))
    )
