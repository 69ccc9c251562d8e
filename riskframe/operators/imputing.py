"""Missing value imputation: the exact median for numeric columns, a constant for categoricals."""

from pyspark.sql import DataFrame

from riskframe.functions.sql import literal, quote
from riskframe.functions.values import finite_or_null
from riskframe.operators.encoding import category_expr
from riskframe.operators.histograms import measure, quantile_ranks
from riskframe.operators.packed import PackedTable
from riskframe.operators.roles import Roles


def fit_medians(table: PackedTable) -> dict[str, float | None]:
    """Compute the interpolated median of each feature's finite values, or None if it has none."""
    histograms = measure(
        table.frame, table.width, lambda hist: quantile_ranks(hist.size, 0.5)
    )
    return {name: hist.quantile(0.5) for name, hist in zip(table.names, histograms)}


def impute(frame: DataFrame, roles: Roles | None = None) -> DataFrame:
    """Impute NULL, NaN and infinities in all features, leaving IDs and the label unchanged."""
    roles = roles or Roles.of(frame)
    medians = fit_medians(PackedTable.of_columns(frame, roles.numeric))
    impute_exprs = {name: category_expr(name) for name in roles.categorical}
    for name, median in medians.items():
        impute_exprs[name] = (
            f"coalesce({finite_or_null(quote(name))}, {literal(median)})"
        )
    return frame.selectExpr(
        *(
            f"{impute_exprs.get(name, quote(name))} AS {quote(name)}"
            for name in frame.columns
        )
    )
