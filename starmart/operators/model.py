"""The star schema: action fact, client, enquiry, staff and date dimensions.

The fact keeps the fan-out grain (one row per live action and live client
link). Dimensions are built from what the fact references, so every fact key
has its dimension row. Cleaning runs as column expressions and broadcast
joins to fixed-size rule tables; the only shuffles are the one that joins
actions to their case's clients and the per-key aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import rules as R
from starmart.functions.dates import fy_label, fy_month_no, fy_start_year, parse_text_date
from starmart.functions.text import fold_ws_key, stage_text, staff_name
from starmart.operators.postcode import enrich_postcodes, with_final_postcode
from starmart.operators.reshape import (
    case_columns_from,
    case_link_stats,
    live_case_clients,
    pivot_client_attributes_from,
    referral_signpost_columns,
)
from starmart.operators.staging import LEGACY_ENQUIRY_TYPE
from starmart.operators.vocabulary import (
    OTHER_CLIENT_COLUMNS,
    with_action_type_clean,
    with_employment_clean,
    with_gender_clean,
    with_nationality_clean,
    with_staged_columns,
)
from starmart.sources import releases
from starmart.sources.tables import Sources
from starmart.sources.writers import write_by_year

# The reporting calendar: financial years starting in April, 2013/14 to 2026/27.
CALENDAR_START = dt.date(2013, 4, 1)
CALENDAR_END = dt.date(2027, 3, 31)
FY_START_MONTH = 4

UNKNOWN_STAFF = "Unknown"

# Closure bands: (upper bound in days, label, sort key); open cases sort last.
CLOSURE_BANDS = [(30, "Under 30 days", 1), (90, "31 - 90 days", 2), (180, "91 - 180 days", 3)]
CLOSURE_OVER = ("Over 180 days", 4)
CLOSURE_OPEN = ("Open / Not yet closed", 5)


# ---------------------------------------------------------------- bands and flags

def closure_band_columns(opened: Column, closed: Column) -> tuple[Column, Column]:
    """Band label and sort key from the opening and closing dates."""
    days = F.datediff(closed, opened)
    label = F.when(closed.isNull(), F.lit(CLOSURE_OPEN[0]))
    sort = F.when(closed.isNull(), F.lit(CLOSURE_OPEN[1]))
    label = label.when(opened.isNull(), F.lit(None))
    sort = sort.when(opened.isNull(), F.lit(None))
    for limit, name, key in CLOSURE_BANDS:
        label = label.when(days <= limit, F.lit(name))
        sort = sort.when(days <= limit, F.lit(key))
    label = label.otherwise(F.lit(CLOSURE_OVER[0]))
    sort = sort.otherwise(F.lit(CLOSURE_OVER[1]))
    return label, sort.cast("int")


def closure_band(spark: SparkSession, root: str) -> DataFrame:
    """Closure band and sort key of every live case, by days from opening to closure."""
    cases = Sources(spark, root).live("cases")
    label, sort = closure_band_columns(F.to_date("case_date"), F.to_date("case_closed_at"))
    return cases.select("case_id", label.alias("closure_band"), sort.alias("closure_band_sort"))


def flag_regulated_column(df: DataFrame, type_col: str, q3_col: str, rules: DataFrame, out: str = "is_iaa") -> DataFrame:
    """``IAA`` when a row of ``regulated_rules`` has this type and third answer, else ``Non-IAA``.

    Case and edge spaces don't matter. The rule table has a fixed size."""
    table = (
        rules.groupBy(fold_ws_key("rule_enquiry_type").alias("_rt"), fold_ws_key("rule_q3_answer").alias("_rq"))
        .agg(F.lit(True).alias("_hit"))
    )
    joined = df.join(
        F.broadcast(table),
        (fold_ws_key(type_col) == F.col("_rt")) & (fold_ws_key(q3_col) == F.col("_rq")),
        "left",
    )
    return joined.withColumn(
        out, F.when(F.col("_hit"), F.lit("IAA")).otherwise(F.lit("Non-IAA"))
    ).drop("_rt", "_rq", "_hit")


def flag_regulated(spark: SparkSession, root: str) -> DataFrame:
    """Regulated immigration advice flag of every live case, from its type and third answer."""
    src = Sources(spark, root)
    cases = src.live("cases").select(
        "case_id", enquiry_type_column("case_type").alias("enquiry_type"),
        stage_text("case_q3_answer").alias("q3_answer"),
    )
    return flag_regulated_column(cases, "enquiry_type", "q3_answer", src.table("regulated_rules"))


# Default age bands, ours: (lower age, label); the last band is open-ended.
DEFAULT_AGE_BANDS = [
    (0, "Under 18"), (18, "18 - 24"), (25, "25 - 34"), (35, "35 - 44"),
    (45, "45 - 54"), (55, "55 - 64"), (65, "65 and over"),
]


def age_band_columns(dob: Column, as_of: Column, bands=DEFAULT_AGE_BANDS) -> tuple[Column, Column, Column]:
    """Age in whole years at ``as_of``, its band label and sort key.

    A date of birth after the reporting date or more than 120 years before it
    is an invalid entry.
    """
    age = F.floor(F.months_between(as_of, dob) / 12).cast("int")
    label = F.when(dob.isNull(), F.lit(None))
    sort = F.when(dob.isNull(), F.lit(None))
    bad = (age < 0) | (age > 120)
    label = label.when(bad, F.lit(R.INVALID))
    sort = sort.when(bad, F.lit(None))
    for i, (lower, name) in reversed(list(enumerate(bands))):
        label = label.when(age >= lower, F.lit(name))
        sort = sort.when(age >= lower, F.lit(i + 1))
    return F.when(~bad, age), label, sort.cast("int")


def age_band(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Clients' age bands at a reporting date, by default the latest live action's date.

    Text that is missing gives Missing entry; text that is not a date gives
    Invalid entry.
    """
    src = Sources(spark, root)
    if as_of is None:
        as_of = src.live("contacts").agg(F.to_date(F.max("action_date"))).first()[0]
    pivot = pivot_client_attributes_from(src).select("client_id", "date_of_birth")
    df = pivot.withColumns({"_dob": parse_text_date("date_of_birth"), "as_of": F.lit(as_of).cast("date")})
    age, label, sort = age_band_columns(F.col("_dob"), F.col("as_of"))
    text = stage_text("date_of_birth")
    label = (
        F.when(text.isNull() | (text == ""), F.lit(R.MISSING))
        .when(F.col("_dob").isNull(), F.lit(R.INVALID))
        .otherwise(label)
    )
    return df.select(
        "client_id", F.col("_dob").alias("date_of_birth"), "as_of",
        age.alias("age"), label.alias("age_band"), sort.alias("age_band_sort"),
    )


def enquiry_type_column(col: str) -> Column:
    """Staged enquiry type with the legacy label renamed."""
    old, new = LEGACY_ENQUIRY_TYPE
    return F.replace(stage_text(col), F.lit(old), F.lit(new))


# ---------------------------------------------------------------- date dimension

def build_dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
    fy_start: int = FY_START_MONTH,
) -> DataFrame:
    """One row per day with financial-year label and month number, month, quarters and week."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )
    d = F.col("date")
    return days.select(
        d,
        fy_label(d, fy_start).alias("fy_label"),
        fy_start_year(d, fy_start).alias("fy_start_year"),
        fy_month_no(d, fy_start).alias("fy_month_no"),
        F.year(d).alias("year"),
        F.month(d).alias("month_no"),
        F.date_format(d, "MMMM").alias("month"),
        F.quarter(d).alias("quarter"),
        ((fy_month_no(d, fy_start) - 1) / 3 + 1).cast("int").alias("fy_quarter"),
        F.weekofyear(d).alias("week"),
    )


# ---------------------------------------------------------------- fact

def _fact_sides(src: Sources) -> tuple[DataFrame, DataFrame]:
    """Live actions and live client links of live cases, with clean types and staff names.

    Cleaning comes before actions meet links, so it is done once per action and link."""
    contacts = src.live("contacts").select("*", stage_text("action_type").alias("_staged_type"))
    actions = with_action_type_clean(contacts, "_staged_type", "_clean_type", src.table("lookups")).select(
        "action_id", F.col("action_case_id").alias("case_id"),
        F.to_date("action_date").alias("action_date"),
        staff_name("action_by").alias("action_by"),
        F.col("_clean_type").alias("action_type"),
        F.col("action_duration_mins").cast("bigint").alias("action_minutes"),
        *referral_signpost_columns(),
    )
    links = live_case_clients(src, ["case_owner", "case_closed_by"]).select(
        "case_id", "client_id",
        staff_name("case_owner").alias("case_owner"), staff_name("case_closed_by").alias("case_closed_by"),
    )
    return actions, links


def build_fact_actions_from(src: Sources) -> DataFrame:
    """One row per live action and live client link of its live case."""
    actions, links = _fact_sides(src)
    return actions.join(links, "case_id", "inner").select(
        "action_id", "case_id", "client_id", "action_date", "action_by", "case_owner", "case_closed_by",
        "action_type", "action_minutes", "referral_agency", "signpost_agency",
    )


def _daily(actions: DataFrame, *keys: str) -> DataFrame:
    return actions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("action_minutes").alias("minutes"),
        F.count("referral_agency").alias("referrals"), F.count("signpost_agency").alias("signposts"),
    )


def activity_from(src: Sources, *columns: str) -> DataFrame:
    """The fact in numbers: see :meth:`Star.activity`."""
    actions, links = _fact_sides(src)
    of_action, of_case = [c for c in columns if c in actions.columns], [c for c in columns if c in links.columns]
    return _daily(actions, "action_date", "case_id", *of_action).join(links.select("case_id", "client_id", *of_case), "case_id", "inner")


def build_fact_actions(spark: SparkSession, root: str) -> DataFrame:
    """The action fact: one row per live action and live client link of its case."""
    return build_fact_actions_from(Sources(spark, root))


# ---------------------------------------------------------------- client dimension

CLIENT_DIM_COLUMNS = [
    "client_id", "added_date", "added_by", "gender", "nationality", "ethnic_origin",
    "spoken_language", "english_proficiency", "employment_status", "housing_status",
    "housing_provider", "client_immigration_status", "marital_status", "sexual_orientation",
    "religion", "disability", "post_code_raw", "postcode", "local_authority", "ward", "region",
]
# The thirteen cleaned columns assessed for data quality.
ASSESSED_COLUMNS = [
    "gender", "nationality", "ethnic_origin", "spoken_language", "english_proficiency",
    "employment_status", "housing_status", "housing_provider", "client_immigration_status",
    "marital_status", "sexual_orientation", "religion", "disability",
]


def fact_client_ids(src: Sources) -> DataFrame:
    """Distinct clients the fact references: live clients linked to a live case
    that has at least one live action. Read from the link table and the case
    keys of actions, without building the fanned-out fact."""
    acted = src.live("contacts").select(F.col("action_case_id").alias("case_id")).distinct()
    return live_case_clients(src).join(acted, "case_id", "left_semi").select("client_id").distinct()


def client_attributes_from(src: Sources) -> DataFrame:
    """Cleaned attributes and geography of every live client.

    Each cleaner joins only fixed-size, key-unique rule tables, so a report
    that reads none of its output column has that join removed by the
    optimiser."""
    lookups = src.table("lookups")
    clients = src.live("client_records").select("client_id", "created_at", "created_by")
    df = clients.join(pivot_client_attributes_from(src), "client_id", "left")
    df = with_gender_clean(df, "gender", "_gender")
    df = with_nationality_clean(df, "nationality", "_nationality", lookups)
    df = with_employment_clean(df, "employment_status", "_employment", lookups)
    df = with_staged_columns(df, [(f"_clean_{o}", r) for o, r in OTHER_CLIENT_COLUMNS])
    df = with_final_postcode(df, "post_code")
    df = enrich_postcodes(df, src.table("postcode_gazetteer"), src.table("postcode_cache"))
    cleaned = {
        "gender": F.col("_gender"),
        "nationality": F.col("_nationality"),
        "employment_status": F.col("_employment"),
        **{out: F.col(f"_clean_{out}") for out, _ in OTHER_CLIENT_COLUMNS},
    }
    return df.select(
        "client_id",
        F.to_date("created_at").alias("added_date"),
        staff_name("created_by").alias("added_by"),
        *[cleaned[c].alias(c) for c in CLIENT_DIM_COLUMNS[3:16]],
        F.col("post_code").alias("post_code_raw"),
        "postcode", "local_authority", "ward", "region",
    )


def client_registration_from(src: Sources) -> DataFrame:
    """Registration date and registrar of every live client (no cleaning)."""
    return src.live("client_records").select(
        "client_id", F.to_date("created_at").alias("added_date"), staff_name("created_by").alias("added_by")
    )


def build_dim_client_from(src: Sources) -> DataFrame:
    """One row per client referenced by the fact, with cleaned attributes and geography."""
    return client_attributes_from(src).join(fact_client_ids(src), "client_id", "left_semi")


def build_dim_client(spark: SparkSession, root: str) -> DataFrame:
    """The client dimension: one row per client the fact references."""
    return build_dim_client_from(Sources(spark, root))


# ---------------------------------------------------------------- enquiry dimension

def _enquiry_columns(per_case_cols: list[str]) -> list[Column]:
    opened, closed = F.to_date("case_date"), F.to_date("case_closed_at")
    band, band_sort = closure_band_columns(opened, closed)
    return [
        "case_id",
        F.col("min_client_id").alias("client_id"),
        opened.alias("opened_date"),
        closed.alias("closed_date"),
        staff_name("case_owner").alias("owner"),
        staff_name("case_created_by").alias("created_by"),
        staff_name("case_closed_by").alias("closed_by"),
        enquiry_type_column("case_type").alias("enquiry_type"),
        stage_text("case_q1_answer").alias("q1_answer"),
        stage_text("case_q2_answer").alias("q2_answer"),
        stage_text("case_q3_answer").alias("q3_answer"),
        band.alias("closure_band"),
        band_sort.alias("closure_band_sort"),
        *per_case_cols,
    ]


_PER_CASE = ["last_action_date", "latest_deadline_date", "enquiry_time", "last_action_info"]


def enquiry_attributes_from(src: Sources) -> DataFrame:
    """Dates, staff roles, type, answers and closure band of every live case,
    without the per-case action columns (reports join facts to these)."""
    cases = src.live("cases").join(case_link_stats(src).select("case_id", "min_client_id"), "case_id", "left")
    return cases.select(*_enquiry_columns([]))


def build_dim_enquiry_from(src: Sources) -> DataFrame:
    """One row per case referenced by the fact, with roles, answers, band and case columns."""
    df = case_columns_from(src).join(src.table("cases"), "case_id", "inner")
    return df.select(*_enquiry_columns(_PER_CASE))


def enquiries_with_case_columns(src: Sources, known: DataFrame) -> DataFrame:
    """Enquiry rows as their cases are now, with the per-case action columns of `known` rows."""
    kept = known.select("case_id", F.col("client_id").alias("min_client_id"), *_PER_CASE)
    return kept.join(src.table("cases"), "case_id", "inner").select(*_enquiry_columns(_PER_CASE))


def build_dim_enquiry(spark: SparkSession, root: str) -> DataFrame:
    """The enquiry dimension: one row per case the fact references."""
    return build_dim_enquiry_from(Sources(spark, root))


# ---------------------------------------------------------------- staff dimension

def build_dim_staff_from(staff: DataFrame) -> DataFrame:
    """Proper-cased names of live accounts plus an ``Unknown`` member."""
    live = staff.filter(F.col("staff_deleted_at").isNull())
    named = (
        live.select(
            staff_name("staff_username").alias("staff_name"),
            F.col("staff_access_level").alias("access_level"),
            F.col("staff_primary_site").alias("site"),
        )
        .filter(F.col("staff_name") != UNKNOWN_STAFF)
        .groupBy("staff_name")
        .agg(F.min("access_level").alias("access_level"), F.min("site").alias("site"))
    )
    unknown = staff.sparkSession.createDataFrame(
        [(UNKNOWN_STAFF, None, None)], "staff_name string, access_level string, site string"
    )
    return named.unionByName(unknown)


def build_dim_staff(spark: SparkSession, root: str) -> DataFrame:
    """The staff dimension: proper-cased live account names plus Unknown."""
    return build_dim_staff_from(Sources(spark, root).table("staff"))


# ---------------------------------------------------------------- the star

def calendar_fy_labels(start: dt.date, end: dt.date, fy_start: int = FY_START_MONTH) -> list[str]:
    """Financial-year labels of a calendar range, computed from its bounds."""
    first = start.year - (1 if start.month < fy_start else 0)
    last = end.year - (1 if end.month < fy_start else 0)
    return [f"{y}/{(y + 1) % 100:02d}" for y in range(first, last + 1)]


class Star:
    """The fact and dimensions as lazy DataFrames, each built on first use.

    A report only plans the tables and columns it reads, and Catalyst prunes
    the rest. ``client_attributes`` and ``enquiry_attributes`` carry the
    dimension columns for every live client and case; reports that reach them
    from fact rows use these, which avoids deriving the dimension's row set
    from the fact a second time.
    """

    def __init__(self, builders: dict[str, Callable[..., DataFrame]], fy_labels: list[str]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}
        self.fy_labels = fy_labels

    def _get(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def activity(self, *columns: str) -> DataFrame:
        """Fact rows added up per day, case and client: n, minutes, referrals, signposts.

        `columns` are further fact columns to keep apart. Actions are added up before they meet
        the clients of their case, so a case with a large share of all actions is a row a day to
        whatever follows. A client who is linked to a case twice has its rows twice, as in the fact.
        """
        return self._builders["activity"](*columns)

    fact = property(lambda self: self._get("fact"))
    dim_client = property(lambda self: self._get("dim_client"))
    dim_enquiry = property(lambda self: self._get("dim_enquiry"))
    dim_staff = property(lambda self: self._get("dim_staff"))
    dim_date = property(lambda self: self._get("dim_date"))
    client_attributes = property(lambda self: self._get("client_attributes"))
    client_registration = property(lambda self: self._get("client_registration"))
    enquiry_attributes = property(lambda self: self._get("enquiry_attributes"))

    @classmethod
    def from_sources(
        cls, spark: SparkSession, root: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
    ) -> Star:
        return cls.of(Sources(spark, root), start, end)

    @classmethod
    def of(cls, src: Sources, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Star:
        return cls(
            {
                "fact": lambda: build_fact_actions_from(src),
                "activity": lambda *columns: activity_from(src, *columns),
                "dim_client": lambda: build_dim_client_from(src),
                "dim_enquiry": lambda: build_dim_enquiry_from(src),
                "dim_staff": lambda: build_dim_staff_from(src.table("staff")),
                "dim_date": lambda: build_dim_date(src.spark, start, end),
                "client_attributes": lambda: client_attributes_from(src),
                "client_registration": lambda: client_registration_from(src),
                "enquiry_attributes": lambda: enquiry_attributes_from(src),
            },
            calendar_fy_labels(start, end),
        )

    @classmethod
    def from_published(cls, spark: SparkSession, path: str) -> Star:
        """Read a star written by :func:`publish_star_to`, all of it from its newest release."""
        return cls.from_release(spark, releases.latest(spark, path.rstrip("/")))

    @classmethod
    def from_release(cls, spark: SparkSession, release: releases.Release) -> Star:
        def reader(name: str) -> Callable[[], DataFrame]:
            return lambda: releases.read(spark, release[name])

        def fact() -> DataFrame:
            return releases.read(spark, release["fact_actions"], "action_date").drop("fiscal_year")

        dim_date = reader("dim_date")()
        labels = sorted(r[0] for r in dim_date.select("fy_label").distinct().collect())
        return cls(
            {
                "fact": fact,
                "activity": lambda *columns: _daily(fact(), "action_date", "case_id", "client_id", *columns),
                "dim_client": reader("dim_client"),
                "dim_enquiry": reader("dim_enquiry"),
                "dim_staff": reader("dim_staff"),
                "dim_date": lambda: dim_date,
                "client_attributes": reader("dim_client"),
                "client_registration": lambda: reader("dim_client")().select(
                    "client_id", "added_date", "added_by"
                ),
                "enquiry_attributes": reader("dim_enquiry"),
            },
            labels,
        )


STAR_TABLES = ["fact_actions", "dim_client", "dim_enquiry", "dim_staff", "dim_date"]


def write_fact(fact: DataFrame, path: str) -> str:
    """Write fact rows to a new folder, by financial year, so that reports on some years skip files."""
    folder = releases.new_folder(path, "fact_actions")
    write_by_year(fact.withColumn("fiscal_year", F.coalesce(fy_label(F.col("action_date")), F.lit("none"))), folder, "fiscal_year")
    return folder


def write_dimensions(
    path: str, fact: DataFrame, clients: DataFrame, enquiries: DataFrame, staff: DataFrame, dates: DataFrame,
) -> releases.Release:
    """Write the four dimensions to new folders; of `clients`, those that the written fact has."""
    clients = clients.join(fact.select("client_id").distinct(), "client_id", "left_semi")
    written = {}
    for name, df in {"dim_client": clients, "dim_enquiry": enquiries, "dim_staff": staff, "dim_date": dates}.items():
        folder = releases.new_folder(path, name)
        df.write.parquet(folder)
        written[name] = [releases.Part(folder)]
    return written


def publish_star_to(star: Star, path: str) -> DataFrame:
    """Write the five tables as a full refresh and report their row counts.

    All are written to new folders and then switched at once, so readers never
    meet tables of two refreshes, and a stopped run changes nothing.
    """
    path = path.rstrip("/")
    spark = star.fact.sparkSession
    seen = releases.latest(spark, path)
    released = {"fact_actions": [releases.Part(write_fact(star.fact, path))]}
    fact = releases.read(spark, released["fact_actions"])
    released |= write_dimensions(path, fact, star.client_attributes, star.dim_enquiry, star.dim_staff, star.dim_date)
    releases.switch(spark, path, released, seen)
    counts = [
        releases.read(spark, released[name]).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in STAR_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out



# Closure band and sort key of each live case, in SQL (DuckDB).
CLOSURE_BAND_SQL = """
SELECT case_id,
  CASE WHEN case_closed_at IS NULL THEN 'Open / Not yet closed'
       WHEN case_date IS NULL THEN NULL
       WHEN date_diff('day', CAST(case_date AS DATE), CAST(case_closed_at AS DATE)) <= 30 THEN 'Under 30 days'
       WHEN date_diff('day', CAST(case_date AS DATE), CAST(case_closed_at AS DATE)) <= 90 THEN '31 - 90 days'
       WHEN date_diff('day', CAST(case_date AS DATE), CAST(case_closed_at AS DATE)) <= 180 THEN '91 - 180 days'
       ELSE 'Over 180 days' END AS closure_band,
  CAST(CASE WHEN case_closed_at IS NULL THEN 5
       WHEN case_date IS NULL THEN NULL
       WHEN date_diff('day', CAST(case_date AS DATE), CAST(case_closed_at AS DATE)) <= 30 THEN 1
       WHEN date_diff('day', CAST(case_date AS DATE), CAST(case_closed_at AS DATE)) <= 90 THEN 2
       WHEN date_diff('day', CAST(case_date AS DATE), CAST(case_closed_at AS DATE)) <= 180 THEN 3
       ELSE 4 END AS INTEGER) AS closure_band_sort
FROM cases WHERE case_deleted_at IS NULL
"""
