"""DuckDB SQL equivalents of the ``contacts`` plans."""

from buspulse.operators.payloads_sql import CONTACTS

CONTACT_COUNTRY_FILTER_SQL = f"""
SELECT seq_no, contact_id, name, tel + 1 AS tel, country, city FROM {CONTACTS} WHERE contains(country, 'China')
"""
