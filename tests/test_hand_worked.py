"""Account reports on a few made-up rows whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

from churnscope.operators import revenue
from churnscope.sources.tables import SCHEMAS


def table(spark, name, *rows):
    """Rows of a table from the columns given; all others are NULL."""
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def plans(spark):
    return table(spark, "plans", *(dict(plan_id=i, plan_name=t, plan_tier=t, monthly_price_usd=Decimal(p), billing_interval="month",
                                        is_public=True) for i, t, p in ((1, "basic", 10), (2, "team", 50))))


def sub(number, customer, plan, start, end=None, status="active"):
    return dict(subscription_id=number, customer_id=customer, plan_id=plan, status=status, start_date=start, end_date=end,
                updated_at=dt.datetime(2026, 9, 30))


def test_monthly_counts_and_churn(spark):
    day = lambda month, d=3: dt.date(2026, month, d)
    subs = table(spark, "subscriptions", sub(1, 1, 1, day(1)), sub(2, 2, 1, day(1), day(2), "cancelled"), sub(3, 3, 1, day(2)),
                 sub(4, 4, 1, day(2), day(2), "expired"), sub(5, 5, 1, None), sub(6, 6, 99, day(1)))
    rows = {r.month: r for r in revenue.monthly_growth_and_churn(subs, plans(spark)).collect()}
    assert {m: (r.new_subscriptions, r.churned_subscriptions) for m, r in rows.items()} == {
        "2026-01": (2, 0), "2026-02": (2, 1), None: (1, 0)}
    assert rows["2026-01"].mom_growth_rate_pct is None and rows["2026-02"].mom_growth_rate_pct == 0
    assert rows[None].mom_growth_rate_pct == -50
    assert [rows[m].churn_rate_pct for m in ("2026-01", "2026-02")] == [0, Decimal("33.33")]
    assert rows["2026-02"].rolling_3m_avg_churn_pct == Decimal("16.67") and rows[None].rolling_3m_avg_churn_pct == Decimal("11.11")
    assert {r.churn_spike_flag for r in rows.values()} == {"Normal"}


def test_downgrades_after_four_tickets(spark):
    customers = table(spark, "customers", *(dict(customer_id=i, company_name=f"c{i}", created_at=dt.datetime(2024, 1, 1)) for i in (1, 2)))
    subs = table(spark, "subscriptions", *(s for c in (1, 2) for s in (
        sub(10 * c, c, 2, dt.date(2026, 1, 1), dt.date(2026, 9, 1), "expired"), sub(10 * c + 1, c, 1, dt.date(2026, 9, 1)))))
    tickets = table(spark, "support_tickets", *(
        dict(ticket_id=10 * c + i, customer_id=c, created_at=dt.datetime(2026, 8, 20 + i), priority="low", status="open")
        for c, n in ((1, 4), (2, 3)) for i in range(n)))
    rows = revenue.downgrades_after_tickets(customers, subs, plans(spark), tickets, "2026-10-01 00:00:00", correct_fanout=True).collect()
    assert [(r.customer_id, r.prev_plan_name, r.curr_plan_name, r.monthly_revenue_lost_usd, r.tickets_before_downgrade)
            for r in rows] == [(1, "team", "basic", 40, 4)]


def test_downgrade_pairs_take_every_earlier_dearer_subscription(spark):
    day = lambda month: dt.date(2026, month, 1)
    subs = table(spark, "subscriptions", sub(1, 1, 2, day(1), day(3)), sub(2, 1, 2, day(3), day(4)), sub(3, 1, 1, day(5)),
                 sub(4, 1, 1, day(2)), sub(5, 1, 99, day(6)), sub(6, 2, 1, day(6)), sub(7, 1, 1, None))
    pairs = revenue.downgrade_pairs(subs, plans(spark)).orderBy("old_subscription_id").collect()
    assert [tuple(r) for r in pairs] == [(1, 1, 3, day(5), 2, 1, 40), (1, 2, 3, day(5), 2, 1, 40)]


def test_tickets_count_once_per_downgrade_pair_by_default(spark):
    customers = table(spark, "customers", dict(customer_id=1, company_name="c", created_at=dt.datetime(2024, 1, 1)))
    subs = table(spark, "subscriptions", *(sub(i, 1, 2, dt.date(2026, 1, i), dt.date(2026, 9, 1)) for i in (1, 2)),
                 sub(3, 1, 1, dt.date(2026, 9, 1)))
    tickets = table(spark, "support_tickets", *(dict(ticket_id=i, customer_id=1, created_at=dt.datetime(2026, 8, 20), priority="low",
                                                     status="open") for i in (1, 2)))
    rows = revenue.downgrades_after_tickets(customers, subs, plans(spark), tickets, "2026-10-01 00:00:00").collect()
    assert [r.tickets_before_downgrade for r in rows] == [4, 4]
