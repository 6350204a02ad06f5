"""Test that jobs sensitive to arrival order are independent of input file order."""

import pytest
from pyspark.errors import StreamingQueryException
from tests.support.tables import deliver_lines
from tillstream.plans.ads.jobs import limit_clicks_on_arrival
from tillstream.plans.ads.sql import ARRIVAL_DAY_WARNINGS
from tillstream.plans.logins.jobs import match_fail_pattern
from tillstream.plans.logins.sql import ON_TIME_FAIL_PAIRS
from tillstream.plans.web.sql import HOT_URLS, SERVER_ERROR_ALERTS


def test_out_of_order_seq_across_runs_raises(spark, tmp_path):
    # The input lines are synthetic.
    source = deliver_lines(tmp_path, "login", ["1,ip,fail,10"], first_seq=5)
    match_fail_pattern(spark, source, str(tmp_path / "output"))
    deliver_lines(tmp_path, "login", ["1,ip,fail,99"], first_seq=4)
    with pytest.raises(StreamingQueryException, match="seq 4 has arrived after 5"):
        match_fail_pattern(spark, source, str(tmp_path / "output"))
