"""Every measure of the yearly and quality reports, for any period, filters and grouping.

A count says which table it counts, which date places a row in the period, and which condition
of its own it has. That condition takes the place of the filter on the same column, as in a
dashboard: with only men selected, ``female_clients`` still counts women. A group is a filter on
its value, so a count that replaces it is the same in every group. All other measures are
computed from counts.

The fact is reduced once to a row per case and client that holds the numbers of both years.
Counts that see the same filters and groups are then taken in one pass over these rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import rules as R
from starmart.functions.dates import year_earlier
from starmart.functions.measures import blank_minus, growth, safe_ratio
from starmart.operators.model import ASSESSED_COLUMNS, UNKNOWN_STAFF, Star, flag_regulated_column
from starmart.plans.cells import is_member
from starmart.plans.clients import DISABILITY_CATEGORIES, FEMALE, MALE, NOT_GLOBAL_MAJORITY, NRPF_STATUSES
from starmart.sources.tables import Sources

FIRST_DAY, LAST_DAY = dt.date(2024, 10, 1), dt.date(2025, 9, 30)
Days = tuple[dt.date, dt.date]


class Count(NamedTuple):
    """Rows of a table that count, or what they add up to."""

    table: str
    of: str | None = None  # count its distinct values instead of rows
    date: str | None = None  # must lie in the period
    when: Callable[[Days], Column] | None = None
    replaces: tuple[str, ...] = ()  # columns whose filters the condition stands for
    adds: str = "rows"


def _is(column: str, *values: str) -> Callable[[Days], Column]:
    return lambda days: F.coalesce(F.col(column).isin(*values), F.lit(False))


def _not(column: str, *values: str) -> Callable[[Days], Column]:
    return lambda days: ~_is(column, *values)(days)


def _registered(days: Days) -> Column:
    return F.coalesce(F.col("added_date").between(*days), F.lit(False))


def _any_assessed(signal: str) -> Callable[[Days], Column]:
    return lambda days: reduce(Column.__or__, [_is(c, signal)(days) for c in ASSESSED_COLUMNS])


_SERVED = Count("fact", "client_id", "action_date")
_ACTIVE = Count("fact", "case_id", "action_date")
_ACTIONS = Count("fact", date="action_date")
_AREA = {"replaces": ("region",)}
_INSIDE, _OUTSIDE = _is("region", R.SERVICE_AREA), _not("region", R.SERVICE_AREA)

COUNTS = {
    "clients_served": _SERVED,
    "new_clients": _SERVED._replace(when=_registered),
    "female_clients": _SERVED._replace(when=_is("gender", FEMALE), replaces=("gender",)),
    "male_clients": _SERVED._replace(when=_is("gender", MALE), replaces=("gender",)),
    "new_female": _SERVED._replace(when=lambda d: _registered(d) & _is("gender", FEMALE)(d), replaces=("gender",)),
    "new_male": _SERVED._replace(when=lambda d: _registered(d) & _is("gender", MALE)(d), replaces=("gender",)),
    "wm_clients": _SERVED._replace(when=_INSIDE, **_AREA),
    "out_of_area_clients": _SERVED._replace(when=_OUTSIDE, **_AREA),
    "with_disability": Count("dim_client", when=_is("disability", *DISABILITY_CATEGORIES), replaces=("disability",)),
    "global_majority": Count("dim_client", when=lambda d: F.col("ethnic_origin").isNotNull() & _not("ethnic_origin", "", *NOT_GLOBAL_MAJORITY)(d)),
    "nrpf": Count("dim_client", when=_is("client_immigration_status", *NRPF_STATUSES), replaces=("client_immigration_status",)),
    "total_enquiries": _ACTIVE,
    "wm_enquiries": _ACTIVE._replace(when=_INSIDE, **_AREA),
    "out_of_area_enquiries": _ACTIVE._replace(when=_OUTSIDE, **_AREA),
    "iaa_enquiries": _ACTIVE._replace(when=_is("is_iaa", "IAA")),
    "new_enquiries": Count("dim_enquiry", date="opened_date"),
    "closed_enquiries": Count("dim_enquiry", date="closed_date"),
    "open_enquiries": Count("dim_enquiry", when=lambda d: F.col("closed_date").isNull(), replaces=("closed_date",)),
    "new_closed": Count("dim_enquiry", date="opened_date", when=lambda d: F.col("closed_date").isNotNull(), replaces=("closed_date",)),
    "closed_no_staff": Count("dim_enquiry", date="closed_date", when=_is("closed_by", UNKNOWN_STAFF), replaces=("closed_by",)),
    "days_to_closure": Count("dim_enquiry", date="closed_date", adds="days"),
    "timed_closures": Count("dim_enquiry", date="closed_date", when=lambda d: F.col("days").isNotNull()),
    "total_actions": _ACTIONS,
    "referrals": _ACTIONS._replace(adds="referrals"),
    "signposts": _ACTIONS._replace(adds="signposts"),
    "minutes": _ACTIONS._replace(adds="minutes"),
    "wm_actions": _ACTIONS._replace(when=_INSIDE, **_AREA),
    "out_of_area_actions": _ACTIONS._replace(when=_OUTSIDE, **_AREA),
    "iaa_actions": _ACTIONS._replace(when=_is("is_iaa", "IAA")),
    "actions_for_new_enquiries": Count("fact", date="opened_date", adds="ever"),
    "total_staff": Count("dim_staff", "staff_name"),
    "total_records": Count("dim_client"),
    "missing_entries": Count("dim_client", when=_any_assessed(R.MISSING), replaces=tuple(ASSESSED_COLUMNS)),
    "invalid_entries": Count("dim_client", when=_any_assessed(R.INVALID), replaces=tuple(ASSESSED_COLUMNS)),
    "assessed": Count("dim_client", "post_code_raw", when=lambda d: F.coalesce(F.col("post_code_raw") != "", F.lit(False)), replaces=("post_code_raw",)),
    "dq_ok": Count("dim_client", "post_code_raw", when=lambda d: F.col("postcode").isNotNull() & _not("postcode", "", *R.SIGNALS)(d), replaces=("postcode",)),
    "dq_error": Count("dim_client", "post_code_raw", when=_is("postcode", *R.SIGNALS), replaces=("postcode",)),
}
_WITH_YEAR_BEFORE = ["clients_served", "new_clients", "total_enquiries", "new_enquiries", "total_actions"]
_PAST = "_last_year"


def reports(months: int) -> dict[str, dict[str, Column]]:
    """Each report's measures as expressions over the counts; those of the year before end in ``_last_year``."""
    plain = lambda *names: {n: F.col(n) for n in names}
    share = lambda whole, **parts: {name: safe_ratio(part, whole) for name, part in parts.items()}

    def compared(total: str, new: str, short: str) -> dict[str, Column]:
        """This year's total, new and returning entities against last year's."""
        pairs = {short: (F.col(total), F.col(total + _PAST)), "new": (F.col(new), F.col(new + _PAST))}
        pairs["returning"] = tuple(blank_minus(a, b) for a, b in zip(pairs[short], pairs["new"]))
        return {f"{n}_last_year": past for n, (_, past) in pairs.items()} | {f"{n}_growth": growth(*pair) for n, pair in pairs.items()}

    returning = blank_minus("total_enquiries", "new_enquiries")
    return {
        "clients_served_by_fy": plain("clients_served", "new_clients") | {"returning_clients": blank_minus("clients_served", "new_clients")},
        "clients_served_growth_by_fy": compared("clients_served", "new_clients", "served"),
        "clients_by_gender_by_fy": plain("female_clients", "male_clients", "new_female", "new_male")
        | share("clients_served", female_pct="female_clients", male_pct="male_clients"),
        "client_demographic_counts_by_fy": plain("with_disability", "global_majority", "nrpf")
        | share("clients_served", with_disability_pct="with_disability", global_majority_pct="global_majority", nrpf_pct="nrpf"),
        "clients_by_service_area_by_fy": plain("wm_clients", "out_of_area_clients")
        | share("clients_served", wm_pct="wm_clients", out_of_area_pct="out_of_area_clients"),
        "enquiries_by_fy": plain("total_enquiries", "new_enquiries") | {"returning_enquiries": returning}
        | share("total_enquiries", new_pct="new_enquiries", returning_pct=returning),
        "enquiry_growth_by_fy": compared("total_enquiries", "new_enquiries", "total"),
        "enquiry_status_by_fy": plain("total_enquiries", "open_enquiries", "closed_enquiries", "new_closed")
        | share("total_enquiries", open_pct="open_enquiries", closed_pct="closed_enquiries"),
        "enquiry_rates_by_fy": plain("total_enquiries", "clients_served") | share("clients_served", enquiries_per_client="total_enquiries")
        | {"avg_enquiries_per_month": F.col("total_enquiries") / months},
        "enquiries_by_service_area_by_fy": plain("total_enquiries", "wm_enquiries", "out_of_area_enquiries")
        | share("total_enquiries", wm_pct="wm_enquiries", out_of_area_pct="out_of_area_enquiries"),
        "avg_days_to_closure_by_fy": plain("closed_enquiries") | share("timed_closures", avg_days_to_closure="days_to_closure"),
        "iaa_enquiries_and_actions_by_fy": plain("total_enquiries", "iaa_enquiries", "total_actions", "iaa_actions")
        | share("total_enquiries", iaa_enquiries_pct="iaa_enquiries") | share("total_actions", iaa_actions_pct="iaa_actions"),
        "actions_by_fy": plain("total_actions", "referrals", "signposts") | {"action_hours": F.col("minutes") / 60}
        | share("total_actions", referral_rate="referrals", signpost_rate="signposts", avg_action_hours=F.col("minutes") / 60)
        | {"actions_per_enquiry": safe_ratio("total_actions", "total_enquiries"), "actions_per_client": safe_ratio("total_actions", "clients_served")},
        "actions_by_service_area_by_fy": plain("total_actions", "wm_actions", "out_of_area_actions")
        | share("total_actions", wm_pct="wm_actions", out_of_area_pct="out_of_area_actions"),
        "actions_for_new_enquiries_by_fy": plain("actions_for_new_enquiries"),
        "actions_per_month_by_fy": plain("total_actions") | {"actions_per_month": F.col("total_actions") / months},
        "action_growth_by_fy": plain("total_actions") | {
            "actions_last_year": F.col("total_actions" + _PAST), "actions_growth": growth("total_actions", "total_actions" + _PAST)},
        "staff_averages_by_fy": plain("total_staff", "closed_no_staff") | share(
            "total_staff", avg_actions_per_staff="total_actions", avg_enquiries_owned_per_staff="total_enquiries",
            avg_enquiries_closed_per_staff="closed_enquiries"),
        "client_dq_summary": plain("total_records", "missing_entries", "invalid_entries")
        | {"dq_issues_pct": safe_ratio(F.coalesce("missing_entries", F.lit(0)) + F.coalesce("invalid_entries", F.lit(0)), "total_records")},
        "postcode_dq_summary": plain("assessed", "dq_ok", "dq_error") | share("assessed", error_pct="dq_error"),
    }


def _fact_rows(star: Star, rules: DataFrame, clients: DataFrame, enquiry: list[str], years: dict[str, Days]) -> DataFrame:
    """A row per case and client: numbers of each year's actions, and the columns that counts ask for."""
    during = {year: F.col("action_date").between(*days) for year, days in years.items()}
    numbers = {"rows": "n", "referrals": "referrals", "signposts": "signposts", "minutes": "minutes"}
    rows = star.activity().groupBy("case_id", "client_id").agg(
        F.sum("n").alias("ever"), *[F.sum(F.when(fits, F.col(n))).alias(name + year) for year, fits in during.items() for name, n in numbers.items()])
    cases = star.enquiry_attributes.select("case_id", *dict.fromkeys(["opened_date", "enquiry_type", "q3_answer", *enquiry]))
    cases = flag_regulated_column(cases, "enquiry_type", "q3_answer", rules=rules)
    return rows.join(clients, "client_id", "left").join(cases, "case_id", "left")


def _same_group(frame: DataFrame, part: DataFrame, keys: list[str]) -> DataFrame:
    part = part.withColumnsRenamed({k: f"_{k}" for k in keys})
    return frame.join(part, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left").drop(*[f"_{k}" for k in keys])


def count_cells(star: Star, rules: DataFrame, by: list[str], where: dict[str, list], first: dt.date, last: dt.date) -> DataFrame:
    """All counts for each group of `by`."""
    client_columns = [c for c in star.dim_client.columns if c != "client_id"]
    enquiry_columns = [c for c in star.dim_enquiry.columns if c not in ("case_id", "client_id")]
    wanted = list(dict.fromkeys([*by, *where]))
    if unknown := set(wanted) - {*client_columns, *enquiry_columns}:
        raise ValueError(f"unknown report columns: {sorted(unknown)}")
    client, enquiry = ([c for c in wanted if c in columns] for columns in (client_columns, enquiry_columns))
    reached = {"fact": client + enquiry, "dim_client": client, "dim_enquiry": enquiry, "dim_staff": []}

    years = {"": (first, last), _PAST: year_earlier(first, last)}
    clients = star.client_attributes.select("client_id", *dict.fromkeys(["added_date", "region", "gender", *client]))
    tables = {
        "fact": _fact_rows(star, rules, clients, enquiry, years).checkpoint(),
        "dim_client": star.dim_client.withColumn("rows", F.lit(1)).checkpoint(),
        "dim_enquiry": star.dim_enquiry.select(*dict.fromkeys(["opened_date", "closed_date", "closed_by", *enquiry]))
        .withColumns({"rows": F.lit(1), "days": F.datediff("closed_date", "opened_date")}),
        "dim_staff": star.dim_staff,
    }

    passes: dict[tuple, dict[str, tuple[Column, Column]]] = {}
    for name, count in COUNTS.items():
        free = [c for c in reached[count.table] if c not in (*count.replaces, count.date)]
        seen = (count.table, count.of, tuple(c for c in by if c in free), tuple(c for c in where if c in free))
        for year in ["", _PAST] if name in _WITH_YEAR_BEFORE else [""]:
            by_action = count.date == "action_date"
            fits = F.col("rows" + year) > 0 if by_action else F.lit(True) if count.date is None else F.col(count.date).between(*years[year])
            if count.when is not None:
                fits = fits & count.when(years[year])
            passes.setdefault(seen, {})[name + year] = (fits, count.adds + year if by_action else count.adds)

    groups = tables["dim_client"] if not enquiry or not set(by) & set(enquiry) else tables["fact" if set(by) & set(client) else "dim_enquiry"]
    cells = groups.select(*by).distinct() if by else groups.sparkSession.range(1).select()
    whole = []
    for (table, entity, keys, filters), counts in passes.items():
        rows = reduce(DataFrame.where, [is_member(c, where[c]) for c in filters], tables[table])
        if entity is None:
            found = rows.groupBy(*keys).agg(*[F.sum(F.when(fits, F.col(adds))).alias(name) for name, (fits, adds) in counts.items()])
        else:
            entities = rows.groupBy(*keys, F.col(entity).alias("_entity")).agg(*[F.max(fits).alias(name) for name, (fits, _) in counts.items()])
            found = entities.groupBy(*keys).agg(*[F.count_if(name).alias(name) for name in counts])
        if keys:
            cells = _same_group(cells, found, list(keys))
        else:
            numbers = found.select(F.struct("*")).scalar()
            whole += [numbers[name].alias(name) for name in counts]
    return cells.select("*", *whole)


def measure(star: Star, rules: DataFrame, by: list[str], where: dict[str, list], first: dt.date, last: dt.date) -> DataFrame:
    """(*by, report, measure, value) of every measure from `first` to `last`, without nulls and zeros.

    `by` and `where` take columns of the client and enquiry dimensions; in `where`, None stands
    for null. Client columns reach actions and clients, enquiry columns reach actions and
    enquiries; a number that a filter or group does not reach is that of all rows. Measures of
    last year take the same days a year earlier. `rules` says which enquiries are regulated
    advice.
    """
    months = len({(first.year * 12 + first.month + i) % 12 for i in range((last.year - first.year) * 12 + last.month - first.month + 1)})
    values = [
        F.struct(F.lit(report).alias("report"), F.lit(name).alias("measure"), value.cast("double").alias("value"))
        for report, measures in reports(months).items() for name, value in measures.items()
    ]
    cells = count_cells(star, rules, list(by), where, first, last)
    return cells.select(*by, F.inline(F.array(*values))).where("value <> 0")


def report_measures(
    spark: SparkSession, root: str, by: tuple[str, ...] = ("region",), where: dict[str, list] | None = None,
    first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY,
) -> DataFrame:
    """All measures for each region, by default with men selected."""
    where = {"gender": [MALE]} if where is None else where
    src = Sources(spark, root)
    return measure(Star.of(src), src.table("regulated_rules"), list(by), where, first, last)
