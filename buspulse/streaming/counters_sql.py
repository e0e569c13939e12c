"""DuckDB reference queries for the final results of the ``counters`` jobs."""

from buspulse.operators.health_sql import assign_windows_sql
from buspulse.operators.payloads_sql import CONTACTS

WORD_TOTALS_SQL = "SELECT word, count(*) AS occurrences FROM word_draws JOIN word_list USING (word_id) GROUP BY ALL"

SLIDING_EVENT_COUNT_SQL = f"""
SELECT word_id, w_start AS window_start, w_end AS window_end, count(*) AS event_count
FROM {assign_windows_sql("(SELECT word_id, ts_ms AS event_ms FROM word_draws)", size_ms=5, slide_ms=2)}
WHERE word_id IS NOT NULL GROUP BY ALL
"""

CONTACT_RUNNING_SUM_SQL = f"""
SELECT seq_no, country, tel, (sum(tel) OVER (PARTITION BY country ORDER BY seq_no))::BIGINT AS running_sum
FROM {CONTACTS} WHERE country IS NOT NULL
"""

JSON_ROW_ROUNDTRIP_SQL = "SELECT contact_id AS f0, info AS f1 FROM contacts"
