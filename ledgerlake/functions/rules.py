"""Scores, bands and labels of the banking marts, as pure Column expressions.

Every rule is a chain of ``F.when`` branches evaluated in order; the first true
branch wins and a comparison with NULL is never true.  Rules take Columns so
that a caller decides whether inputs are taken before or after missing values
become zero, which changes results (a customer without loans has a NULL
active-loan count, and so can never be rated ``Excellent``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of customer_health_status, best first.
HEALTH_EXCELLENT = "Excellent"
HEALTH_GOOD = "Good"
HEALTH_FAIR = "Fair"
HEALTH_NEEDS_ATTENTION = "Needs Attention"

# Labels of activity_status, in evaluation order.
ACTIVITY_DORMANT = "Dormant - No Transactions"
ACTIVITY_INACTIVE = "Inactive - 90+ Days"
ACTIVITY_LOW = "Low Activity - 30-90 Days"
ACTIVITY_HIGH = "Highly Active"
ACTIVITY_ACTIVE = "Active"
ACTIVITY_MODERATE = "Moderate Activity"

# Balance bands: (upper bound, exclusive; label); anything else, NULL included, is the last label.
BALANCE_BANDS = ((0, "Overdrawn"), (100, "Low Balance"), (1000, "Medium Balance"), (10000, "Healthy Balance"))
BALANCE_TOP_BAND = "High Balance"

# Volatility bands of the sample standard deviation: (lower bound, exclusive; label).
VOLATILITY_BANDS = ((1000, "High Volatility"), (500, "Medium Volatility"), (0, "Low Volatility"))
VOLATILITY_NONE = "No Activity"

# Risk categories by uncapped risk points: (minimum points; label).
RISK_CATEGORIES = ((50, "High Risk"), (25, "Medium Risk"))
RISK_LOW = "Low Risk"

# Credit recommendations, in evaluation order.
RECOMMEND_DENY = "Deny New Credit - Default History"
RECOMMEND_MONITOR = "High Risk - Monitor Closely"
RECOMMEND_REVIEW = "Review Credit Limit"
RECOMMEND_OVERDRAFT = "Overdraft Protection Needed"
RECOMMEND_APPROVE = "Approve New Credit"

# Loan statuses that the marts count; matched exactly (case and spaces matter).
LOAN_ACTIVE = "Active"
LOAN_DEFAULT = "Default"

# Accepted account types of the quality checks (precomposed accents).
ACCOUNT_TYPES = ("Nómina", "Corriente", "Ahorro")

SCORE_CAP = 100


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from ``start`` to ``end`` as a long (negative if ``end`` is earlier)."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by a space; NULL if either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def credit_utilization_pct(balance_sum: Column, limit_sum: Column) -> Column:
    """Card balance as a percentage of the card limit; 0 when the limit is not positive.

    NULL inputs give 0 as well (the limit test is not true), matching the
    customer profile.  The risk profile keeps NULL for customers without cards
    by applying this only to customers that have card rows.
    """
    return F.when(limit_sum > 0, (balance_sum / limit_sum) * 100).otherwise(F.lit(0.0))


def customer_health_status(available_credit: Column, active_loans: Column, interactions: Column) -> Column:
    """Customer health label from uncoalesced available credit, active loans and contacts."""
    return (
        F.when((available_credit > 10000) & (active_loans == 0) & (interactions > 0), HEALTH_EXCELLENT)
        .when((available_credit > 5000) & (active_loans <= 1), HEALTH_GOOD)
        .when((available_credit >= 0) & (interactions > 0), HEALTH_FAIR)
        .otherwise(HEALTH_NEEDS_ATTENTION)
    )


def activity_status(last_transaction_date: Column, recent_transactions: Column, as_of: Column) -> Column:
    """Account activity label from the idle days before ``as_of`` and the last-30-day count."""
    idle = days_between(last_transaction_date, as_of)
    return (
        F.when(last_transaction_date.isNull(), ACTIVITY_DORMANT)
        .when(idle > 90, ACTIVITY_INACTIVE)
        .when(idle > 30, ACTIVITY_LOW)
        .when(recent_transactions >= 10, ACTIVITY_HIGH)
        .when(recent_transactions >= 5, ACTIVITY_ACTIVE)
        .otherwise(ACTIVITY_MODERATE)
    )


def balance_category(balance: Column) -> Column:
    """Balance band; a NULL balance falls through to the top band."""
    expr = None
    for bound, label in BALANCE_BANDS:
        expr = F.when(balance < bound, label) if expr is None else expr.when(balance < bound, label)
    return expr.otherwise(BALANCE_TOP_BAND)


def transaction_volatility(stddev: Column) -> Column:
    """Volatility band of the sample standard deviation; NULL or 0 is ``No Activity``."""
    expr = None
    for bound, label in VOLATILITY_BANDS:
        expr = F.when(stddev > bound, label) if expr is None else expr.when(stddev > bound, label)
    return expr.otherwise(VOLATILITY_NONE)


def _tiered(value: Column, tiers, default: int, inclusive: bool = False) -> Column:
    expr = None
    for bound, points in tiers:
        cond = value >= bound if inclusive else value > bound
        expr = F.when(cond, points) if expr is None else expr.when(cond, points)
    return expr.otherwise(default)


def account_value_score(
    balance: Column,
    recent_transactions: Column,
    days_since_opening: Column,
    total_credits: Column,
    total_debits: Column,
) -> Column:
    """Account value from 15 to 100: balance, recent activity, age and net inflow points.

    ``recent_transactions``, ``total_credits`` and ``total_debits`` must already
    be zero-filled; a NULL balance or age earns the lowest tier.
    """
    balance_pts = _tiered(balance, ((10000, 30), (5000, 20), (1000, 10)), 0)
    activity_pts = _tiered(recent_transactions, ((10, 30), (5, 20), (1, 10)), 0, inclusive=True)
    age_pts = _tiered(days_since_opening, ((365, 20), (180, 15), (90, 10)), 5)
    inflow_pts = F.when(total_credits > total_debits, 20).otherwise(10)
    return F.least(F.lit(SCORE_CAP), balance_pts + activity_pts + age_pts + inflow_pts).cast("long")


def risk_points(
    defaulted_loans: Column,
    utilization_pct: Column,
    maxed_out_cards: Column,
    negative_balance_accounts: Column,
    avg_interest_rate: Column,
    total_account_balance: Column,
) -> Column:
    """Uncapped credit-risk points; a NULL input adds nothing."""
    return (
        F.coalesce(defaulted_loans, F.lit(0)) * 25
        + F.when(utilization_pct > 80, 15).otherwise(0)
        + F.coalesce(maxed_out_cards, F.lit(0)) * 10
        + F.coalesce(negative_balance_accounts, F.lit(0)) * 5
        + F.when(avg_interest_rate > 10, 10).otherwise(0)
        + F.when(total_account_balance < 1000, 10).otherwise(0)
    ).cast("long")


def risk_score(points: Column) -> Column:
    """Risk score: the risk points capped at 100."""
    return F.least(F.lit(SCORE_CAP).cast("long"), points)


def risk_category(points: Column) -> Column:
    """Risk category from the uncapped points (the cap does not change the label)."""
    expr = None
    for floor, label in RISK_CATEGORIES:
        expr = F.when(points >= floor, label) if expr is None else expr.when(points >= floor, label)
    return expr.otherwise(RISK_LOW)


def flag(condition: Column) -> Column:
    """A red flag: true when the condition holds, false when it fails or is NULL."""
    return F.coalesce(condition, F.lit(False))


def credit_recommendation(
    defaulted_loans: Column,
    utilization_pct: Column,
    total_account_balance: Column,
    negative_balance_accounts: Column,
) -> Column:
    """Credit decision; it ignores the risk score."""
    return (
        F.when(defaulted_loans > 0, RECOMMEND_DENY)
        .when((utilization_pct > 90) & (total_account_balance < 1000), RECOMMEND_MONITOR)
        .when(utilization_pct > 70, RECOMMEND_REVIEW)
        .when(negative_balance_accounts > 0, RECOMMEND_OVERDRAFT)
        .otherwise(RECOMMEND_APPROVE)
    )


def per_day(total: Column, days: Column) -> Column:
    """``total`` per day of age when the age is positive, else 0."""
    return F.when(days > 0, total / days).otherwise(F.lit(0.0))
