"""Plans that must stay as they are for large tables."""

from __future__ import annotations

import re

from gavel.plans import analysis


def plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_latest_bids_are_cut_before_the_shuffle(spark, sf001):
    text = plan(analysis.latest_bids(spark, sf001))
    limits = re.findall(r"WindowGroupLimit .*?, (Partial|Final)", text)
    assert limits.index("Final") < limits.index("Partial")  # plans read from the last step down
    between = text[text.index("Final"):text.index("Partial")]
    assert "Exchange hashpartitioning(auction_id" in between
