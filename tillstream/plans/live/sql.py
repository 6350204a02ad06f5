"""The live jobs as DuckDB SQL, assuming a single input batch with no late rows."""

from tillstream.plans.logins.sql import FAIL_PAIRS
from tillstream.plans.traffic.sql import HOURLY_PAGE_VIEWS, HOURLY_VISITORS

HOURLY_TRAFFIC = (
    f"SELECT * FROM ({HOURLY_PAGE_VIEWS}) JOIN ({HOURLY_VISITORS}) USING (window_end)"
)

FAIL_PAIRS_WITHOUT_MESSAGE = f"SELECT * EXCLUDE (message) FROM ({FAIL_PAIRS})"
