"""Anomaly scoring of postings against the paying account's baseline.

The score is the sum of three surprisal values, in nats: amount, counterparty and weekday. The
amount and weekday baselines are leave-one-out, so a posting cannot mask its own anomaly. Accounts
with little history are smoothed towards their peer group (same ledger account and currency).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldora.marts.dimensions import get_latest_accounts
from saldora.operators.skew import lookup_join, salted_join
from saldora.session import checkpoint
from saldora.tables import POSTING_VALUE_COLUMNS

# Weight of the peer group prior, as an equivalent number of the account's own postings.
PEER_PRIOR_WEIGHT = 5

# Variance floor: allows a spread of about 10% even if an account always pays the same amount.
MIN_VARIANCE = 0.01

# Degrees of freedom of the Student's t-distribution used to model the transformed amounts.
DEGREES_OF_FREEDOM = 10

PAYER_KEY = "debet_account_rk"
PAIR_KEYS = [PAYER_KEY, "credit_account_rk"]
SCORE_COMPONENTS = ("amount", "counterparty", "weekday")
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# Additive statistics for the baselines, rolled up from account pairs to accounts to peer groups.
# ``size`` is asinh(amount), a log-like transform that also handles zero and negative amounts.
AGGREGATIONS = {
    "postings": "count(*)",
    "sized": "count(size)",
    "size_sum": "coalesce(sum(size), 0)",
    "size_squares": "coalesce(sum(size * size), 0)",
    **{
        day: f"count_if(weekday(oper_date) = {index})"
        for index, day in enumerate(WEEKDAYS)
    },
}


def score_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each posting with its three surprisals, their sum ``score`` and ``main_reason``."""
    postings_with_size = postings.selectExpr(
        *POSTING_VALUE_COLUMNS, "asinh(double(debet_amount)) as size"
    )
    agg_exprs = (F.expr(f"{expr} as {name}") for name, expr in AGGREGATIONS.items())
    pair_stats = checkpoint(postings_with_size.groupBy(*PAIR_KEYS).agg(*agg_exprs))
    pair_counts = pair_stats.selectExpr(*PAIR_KEYS, "postings as pair_postings")
    pair_baselines = salted_join(
        pair_counts,
        _build_account_baselines(pair_stats, accounts),
        [PAYER_KEY],
        by=PAIR_KEYS,
    ).selectExpr(
        "* except (pair_postings, usual_pair_postings)",
        "greatest(ln(usual_pair_postings / pair_postings), 0) as counterparty_surprise",
    )
    mean = "((size_sum - size) / others)"
    mean_square = "(size_squares - size * size) / others"
    variance = f"greatest({mean_square} - {mean} * {mean}, {MIN_VARIANCE})"
    distance = f"(size - {mean}) * (size - {mean}) / {variance} / {DEGREES_OF_FREEDOM}"
    component_columns = [f"{name}_surprise" for name in SCORE_COMPONENTS]
    reason_cases = " ".join(
        f"when {name}_surprise then '{name}'" for name in SCORE_COMPONENTS
    )
    return (
        salted_join(postings_with_size, pair_baselines, PAIR_KEYS, by=["oper_date"])
        .selectExpr(
            *POSTING_VALUE_COLUMNS,
            f"coalesce({DEGREES_OF_FREEDOM + 1} / 2 * log1p({distance}), 0) as amount_surprise",
            "counterparty_surprise",
            "weekday_surprises[weekday(oper_date)] as weekday_surprise",
        )
        .selectExpr(
            "*",
            f"{' + '.join(component_columns)} as score",
            f"case greatest({', '.join(component_columns)}) when 0 then null {reason_cases} end as main_reason",
        )
    )


def _build_account_baselines(pair_stats: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute per-payer statistics, smoothed with the peer group prior.

    ``others`` is the leave-one-out count of amounts plus the prior weight.
    """
    peer_groups = get_latest_accounts(
        accounts, "ledger_account", "currency_rk"
    ).selectExpr(
        f"account_rk as {PAYER_KEY}",
        "concat(currency_rk, '/', ledger_account) as peers",
    )
    payer_stats = checkpoint(
        pair_stats.groupBy(PAYER_KEY)
        .agg(
            *(F.expr(f"sum({name}) as {name}") for name in AGGREGATIONS),
            F.expr(
                "exp(sum(postings * ln(postings)) / sum(postings)) as usual_pair_postings"
            ),
        )
        .join(peer_groups, PAYER_KEY, "left")
        .fillna({"peers": "unknown"})
    )
    peer_stats = payer_stats.groupBy("peers").agg(
        F.expr("try_divide(sum(size_sum), sum(sized)) as peer_size"),
        F.expr("try_divide(sum(size_squares), sum(sized)) as peer_square"),
        *(
            F.expr(f"(sum({day}) + 1) / (sum(postings) + 7) as peer_{day}")
            for day in WEEKDAYS
        ),
    )
    weekday_shares = (
        f"({day} - 1 + {PEER_PRIOR_WEIGHT} * peer_{day}) / (postings - 1 + {PEER_PRIOR_WEIGHT})"
        for day in WEEKDAYS
    )
    weekday_surprisals = ", ".join(
        f"greatest(-ln(7 * {share}), 0)" for share in weekday_shares
    )
    return lookup_join(payer_stats, peer_stats, ["peers"]).selectExpr(
        PAYER_KEY,
        "usual_pair_postings",
        f"sized - 1 + {PEER_PRIOR_WEIGHT} as others",
        f"size_sum + {PEER_PRIOR_WEIGHT} * peer_size as size_sum",
        f"size_squares + {PEER_PRIOR_WEIGHT} * peer_square as size_squares",
        f"array({weekday_surprisals}) as weekday_surprises",
    )
