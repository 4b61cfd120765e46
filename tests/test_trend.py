from collections import defaultdict

from lapsehouse.plans.analytics import premium_at_risk_trend
from lapsehouse.plans.facts import analytical_lapses


def test_trend_adds_up_three_months(spark, data_root):
    tables = f"{data_root}/sf0.001"
    counts, premiums = defaultdict(int), defaultdict(list)
    for r in analytical_lapses(spark, tables).select("province", "full_date", "premium_amount").collect():
        at = (r.province, 12 * r.full_date.year + r.full_date.month)
        counts[at] += 1
        premiums[at] += [] if r.premium_amount is None else [r.premium_amount]
    rows = premium_at_risk_trend(spark, tables).collect()
    assert len(rows) == 36 * len({p for p, _ in counts})
    for r in rows:
        at = 12 * r.month.year + r.month.month
        recent = [x for k in range(3) for x in premiums[r.province, at - k]]
        own = premiums[r.province, at]
        assert (r.lapses, r.lapses_3m) == (counts[r.province, at], sum(counts[r.province, at - k] for k in range(3)))
        assert (r.premium_total, r.premium_3m) == (sum(own) if own else None, sum(recent) if recent else None)
