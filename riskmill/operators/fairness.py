"""Group fairness of a model's decisions: demographic parity and equalised odds (Hardt, 2016)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskmill.functions.scalar import text
from riskmill.operators.frames import with_columns, explode_rows, aggregate_by
from riskmill.operators.metrics import confusion_aggregates
from riskmill.operators.ranking import over

UNKNOWN_GROUP = "unknown"


def compute_group_rates(
    decisions: DataFrame, attributes: Mapping[str, str], flagged_sql: str
) -> DataFrame:
    """Compute rates per ``attribute`` and ``group_name``, plus each attribute's fairness gaps.

    ``attributes`` maps each attribute to a SQL expression for a row's group. Nulls are assigned to
    the "unknown" group, which is excluded from the gaps. Rows with a null ``label`` count towards
    the selection rate only.
    """
    memberships = (
        {
            "attribute": text(name),
            "group_name": f"coalesce({group}, {text(UNKNOWN_GROUP)})",
        }
        for name, group in attributes.items()
    )
    counts = aggregate_by(
        explode_rows(decisions, ["label", f"{flagged_sql} AS flagged"], memberships),
        ["attribute", "group_name"],
        rows="count(*)",
        selection_rate="count_if(flagged) / count(*)",
        **confusion_aggregates("flagged"),
    )
    rates = with_columns(
        counts,
        true_positive_rate="try_divide(tp, tp + fn)",
        false_positive_rate="try_divide(fp, fp + tn)",
    )

    def gap_sql(rate: str) -> str:
        known_rate = f"IF(group_name = {text(UNKNOWN_GROUP)}, NULL, {rate})"
        window = over(["attribute"])
        return f"max({known_rate}) {window} - min({known_rate}) {window}"

    return with_columns(
        rates,
        parity_difference=gap_sql("selection_rate"),
        odds_difference=f"greatest({gap_sql('true_positive_rate')}, {gap_sql('false_positive_rate')})",
    )
