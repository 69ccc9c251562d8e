"""Streaming aggregation of repayment behaviour per loan."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import aggregate
from riskframe.functions.values import finite_or_null
from riskframe.plans.loans import LOAN_KEY, PAYMENTS
from riskframe.session import resolve_output_dir
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.tables import stream_table
from riskframe.streaming.running import upsert_stream

PAYMENT_SCHEMA = (
    "sk_id_prev bigint, days_instalment double, days_entry_payment double, "
    "amt_instalment double, amt_payment double"
)
_ROLLUP_SCHEMA = (
    "sk_id_prev bigint, payment_rows bigint, late_rows bigint, low_rows bigint, "
    "amt_payment_min double, amt_payment_max double, amt_payment_mean double, "
    "amt_payment_sum double"
)


def stream_payment_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain late payment counts, underpayment counts and payment amount statistics per loan.

    The state is one small row per loan, and each micro-batch writes only the loans it updated.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/payment_rollup"
    table = KeyedTable(spark, path, LOAN_KEY, _ROLLUP_SCHEMA)
    amount_sql = finite_or_null("amt_payment")
    rollup_df = aggregate(
        stream_table(spark, data_dir, PAYMENTS.name, PAYMENT_SCHEMA).where(
            f"{LOAN_KEY} IS NOT NULL"
        ),
        [LOAN_KEY],
        "count(*) AS payment_rows",
        f"count_if({PAYMENTS.derived['late']}) AS late_rows",
        f"count_if({PAYMENTS.derived['low_payment']}) AS low_rows",
        f"min({amount_sql}) AS amt_payment_min",
        f"max({amount_sql}) AS amt_payment_max",
        f"avg({amount_sql}) AS amt_payment_mean",
        f"coalesce(sum({amount_sql}), 0) AS amt_payment_sum",
    )
    return upsert_stream(table, rollup_df, follow)
