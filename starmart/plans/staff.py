"""Staff workload measures. Each measure reaches the staff dimension through its
own role (actor, owner, creator, closer); names absent from the dimension
fall into a null staff group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import blank_count, safe_ratio
from starmart.operators.model import UNKNOWN_STAFF, Star
from starmart.plans.enquiries import active_enquiries, enquiries_on
from starmart.plans.report import entities_by_fy, fact_by_fy, fy_frame, fy_labels, on_frame, spread_over

_MEASURES = ["actions", "enquiries_owned", "new_owned", "open_owned", "created", "closed"]


def _role_counts(df: DataFrame, name_col: str, measure: str) -> DataFrame:
    """(fy_label, raw name, measure count) rows for one role."""
    return df.groupBy("fy_label", F.col(name_col).alias("_name")).agg(F.count(F.lit(1)).alias(measure))


def staff_workload_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Per (year, staff member): actions, enquiries owned, opened, open, created and closed."""
    star = Star.from_sources(spark, root)
    dim = star.dim_enquiry
    owners = star.enquiry_attributes.select("case_id", "owner")
    parts = [
        fact_by_fy(star, "action_by").groupBy("fy_label", F.col("action_by").alias("_name")).agg(F.sum("n").alias("actions")),
        _role_counts(entities_by_fy(star, "case_id").join(owners, "case_id", "left"), "owner", "enquiries_owned"),
        _role_counts(enquiries_on(star, "opened_date", ["owner"]), "owner", "new_owned"),
        spread_over(
            dim.filter(F.col("closed_date").isNull()).groupBy(F.col("owner").alias("_name")).agg(
                F.count(F.lit(1)).alias("open_owned")
            ),
            fy_labels(star),
        ),
        _role_counts(enquiries_on(star, "opened_date", ["created_by"]), "created_by", "created"),
        _role_counts(enquiries_on(star, "closed_date", ["closed_by"]), "closed_by", "closed"),
    ]
    long = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [p.select("fy_label", "_name", *[c for c in _MEASURES if c in p.columns]) for p in parts],
    )
    names = star.dim_staff.select(F.col("staff_name").alias("_name"), F.col("staff_name"))
    keyed = long.join(F.broadcast(names), "_name", "left")
    out = keyed.groupBy("fy_label", "staff_name").agg(*[F.sum(c).alias(c) for c in _MEASURES])
    return out.select(
        "fy_label", "staff_name", *[blank_count(c).alias(c) for c in _MEASURES]
    ).filter(F.coalesce(*[F.col(c) for c in _MEASURES]).isNotNull())


def staff_averages_by_fy(spark: SparkSession, root: str) -> DataFrame:
    """Head count (Unknown included), closures by no named staff, and actions,
    owned enquiries and closures per head; a blank numerator gives 0."""
    star = Star.from_sources(spark, root)
    heads = star.dim_staff.agg(F.count_distinct("staff_name").alias("total_staff"))
    closed = enquiries_on(star, "closed_date", ["closed_by"]).groupBy("fy_label").agg(
        blank_count(F.count(F.lit(1))).alias("_closed"),
        blank_count(F.count_if(F.col("closed_by") == UNKNOWN_STAFF)).alias("closed_no_staff"),
    )
    actions = fact_by_fy(star).groupBy("fy_label").agg(F.sum("n").alias("_actions"))
    df = on_frame(
        fy_frame(star).select("fy_label"),
        [spread_over(heads, fy_labels(star)), closed, actions, active_enquiries(star)],
        ["fy_label"],
    )

    def per_head(c: str):
        return safe_ratio(F.coalesce(F.col(c), F.lit(0)), "total_staff")

    return df.select(
        "fy_label", F.col("total_staff").cast("bigint").alias("total_staff"), "closed_no_staff",
        per_head("_actions").alias("avg_actions_per_staff"),
        per_head("total_enquiries").alias("avg_enquiries_owned_per_staff"),
        per_head("_closed").alias("avg_enquiries_closed_per_staff"),
    )
