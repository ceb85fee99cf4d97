"""DuckDB statements that state the results of the streaming queries, used to test them.

After the whole stream has been read each result equals a batch statement.
"""

from ..operators.answers_sql import LATEST_ANSWERS, OUTCOME_SQL, RESPONSE_OUTCOMES
from ..operators.consolidate_sql import OBSERVATION_COLUMNS_SQL
from ..operators.refresh_sql import FINAL_CTES

STREAMING_LATEST_ANSWERS = LATEST_ANSWERS

STREAMING_OUTCOMES = RESPONSE_OUTCOMES

STREAMING_REFRESH = f"WITH {FINAL_CTES} SELECT {OBSERVATION_COLUMNS_SQL} FROM final"

STREAMING_LOAD_SUMMARY = f"""
WITH {FINAL_CTES}
SELECT count(*)::BIGINT AS n_rows, max(date) AS max_date,
       (SELECT count(*) FROM live)::BIGINT AS n_live
FROM final
"""

STREAMING_REJECTS = f"""
SELECT request_id, cbsa_code, date, timezone('UTC', fetched_at) AS fetched_at, reason FROM (
  SELECT *, {OUTCOME_SQL} AS reason FROM aqi_responses
) WHERE reason IN ('request_failed', 'unparsable')
"""
