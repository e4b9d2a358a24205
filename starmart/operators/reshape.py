"""The extract: soft deletes, EAV pivots, household and owner history, the
case-level columns and the flat interaction table.

Shape of the plan (all declarative; Catalyst and AQE pick the physical joins):

* Side tables are reduced to one row per key *before* joining (pivots,
  household pick, owner list, per-case columns), each one shuffle with
  map-side partial aggregation, so a hot key is combined before it moves.
* The per-case columns are a grouped aggregate joined back on ``case_id``
  rather than windows: a window would pull every row of a hot case into one
  task, an aggregate reduces it to one row per map task first.
* Nothing is broadcast by hint: the planner broadcasts a side whose size it has
  checked, and otherwise AQE's skew join splits a hot ``case_id`` partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import WHITE_SPACE, fold_key, fold_ws_key
from starmart.operators.hygiene import stage
from starmart.sources.tables import Sources

# Client EAV fields carried into the extract, as stored in attr_field.
CLIENT_FIELDS = [
    "Surname", "First Names", "Known As", "Date Of Birth", "Mobile Number", "Email",
    "House Number", "Address Line 1", "Address Line 2", "Post Code", "Town", "Nationality",
    "Gender", "Gender At Birth", "Ethnic Origin", "Religion", "Marital Status",
    "Sexual Orientation", "Disability", "Spoken Language", "English Proficiency",
    "Date Of Arrival", "Employment Status", "Housing Status", "Housing Provider",
    "Immigration Status", "Status Date Granted", "Status Expiry Date", "National Insurance No",
    "Home Office Ref", "Asylum Support Ref", "Next Of Kin Name", "Next Of Kin Contact",
    "Referral Source", "Referral Route", "Project Tag",
]

# Case EAV fields carried into the extract.
CASE_FIELDS = ["Project Tag", "Project Tag 2", "Referral Source", "Signpost Source", "Vulnerabilities"]


def snake(name: str) -> str:
    """A field name in snake case (lower case, words joined by underscores)."""
    return "_".join(name.lower().split())


# ---------------------------------------------------------------- generic operators

def pivot_eav(
    df: DataFrame, entity: str, field: str, value: str, fields: list[str], entity_out: str
) -> DataFrame:
    """One row per entity with one column per listed field.

    Field names match ignoring case and trailing spaces. Several values of one
    field resolve to the greatest string (binary order); unlisted fields are
    ignored, but an entity with only unlisted fields still gets a row. The list
    is passed explicitly, so there is no value-discovery job.
    """
    key = fold_key(field).alias("_field_key")
    slim = df.select(F.col(entity).alias(entity_out), key, F.col(value).alias("_value"))
    aggs = [
        F.max(F.when(F.col("_field_key") == F.lit(f.lower()), F.col("_value"))).alias(snake(f))
        for f in fields
    ]
    return slim.groupBy(entity_out).agg(*aggs)


def last_by_order(value: Column, *order: Column) -> Column:
    """Aggregate: ``value`` of the row that sorts last on the ``order`` fields.

    Struct comparison puts null fields first, so a leading ``isNotNull`` flag
    ranks rows with a null sort column below all others.
    """
    return F.max_by(value, F.struct(*order))


def concat_sorted(df: DataFrame, key: str, value: str, sep: str = ", ") -> DataFrame:
    """Join each key's non-null values, ascending, repeats kept; all-null gives null.

    Repeats are counted first, so the list held per key is bounded by its
    distinct values rather than by its raw rows.
    """
    counted = (
        df.filter(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    listed = counted.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))).alias("_vals")
    )
    joined = F.array_join(
        F.flatten(F.transform("_vals", lambda x: F.array_repeat(x["v"], x["n"].cast("int")))), sep
    )
    keys = df.select(key).distinct()
    return keys.join(listed, key, "left").select(key, joined.alias("joined"))


def project_rename(df: DataFrame, mapping: dict[str, str], drop: list[str] = ()) -> DataFrame:
    """Select and rename columns (``{output: input}``), then drop some; an
    unknown input or dropped column is an error rather than a silent null."""
    unknown = [c for c in list(mapping.values()) + list(drop) if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return df.select(*[F.col(src).alias(out) for out, src in mapping.items()]).drop(*drop)


def join_live(left: DataFrame, right: DataFrame, on: str | list[str], deleted_at: str) -> DataFrame:
    """Left join that only matches live rows of ``right``: a deleted parent
    gives nulls and the left row stays (the delete test sits in the join
    condition, not in a filter after it)."""
    live = right.filter(F.col(deleted_at).isNull())
    return left.join(live, on, "left")


# ---------------------------------------------------------------- extract pieces

def pivot_client_attributes_from(src: Sources) -> DataFrame:
    """Client EAV pivot over the given sources."""
    return pivot_eav(
        src.live("client_attributes"), "attr_client_id", "attr_field", "attr_value",
        CLIENT_FIELDS, "client_id",
    )


def pivot_case_attributes_from(src: Sources) -> DataFrame:
    """Case EAV pivot over the given sources."""
    return pivot_eav(
        src.live("case_attributes"), "case_attr_case_id", "case_attr_field", "case_attr_value",
        CASE_FIELDS, "case_id",
    )


def household_reference_from(src: Sources) -> DataFrame:
    """Each live client's household: latest live link, else own id for a main client.

    Latest means the greatest creation time, null times last, ties to the
    smallest non-null household id.
    """
    rel = src.live("client_relationships")
    created = F.col("rel_created_at")
    ref = F.col("rel_household_ref_id")
    picked = rel.groupBy(F.col("rel_client_id").alias("client_id")).agg(
        last_by_order(ref, created.isNotNull(), created, ref.isNotNull(), -ref).alias("linked_ref")
    )
    clients = src.live("client_records").select("client_id", "is_primary_client")
    return clients.join(picked, "client_id", "left").select(
        "client_id",
        F.coalesce(
            F.col("linked_ref"),
            F.when(F.col("is_primary_client") == 1, F.col("client_id")),
        ).alias("household_ref"),
    )


def previous_owners_from(src: Sources) -> DataFrame:
    """Each case's previous owners, sorted and comma-separated, repeats kept."""
    hist = src.table("case_ownership_history")
    return concat_sorted(hist, "hist_case_id", "hist_previous_owner").select(
        F.col("hist_case_id").alias("case_id"), F.col("joined").alias("previous_owners")
    )


def live_links(src: Sources) -> DataFrame:
    """(case_id, client_id) of every live link row."""
    return src.live("case_client_link").select(
        F.col("link_case_id").alias("case_id"), F.col("link_client_id").alias("client_id")
    )


def live_case_clients(src: Sources, case_cols: list[str] = ()) -> DataFrame:
    """(case_id, client_id) for each live link of a live case to a live client,
    with any requested columns of the case.

    Identical link rows each stay, since each one fans out the actions again. Clients are joined
    last: the result is then partitioned by client, and a join with actions shuffles it by case
    once more, which lets adaptive execution split a case that holds many actions.
    """
    cases = src.live("cases").select("case_id", *case_cols)
    clients = src.live("client_records").select("client_id")
    if case_cols:
        return live_links(src).join(cases, "case_id").join(clients.distinct(), "client_id")
    return live_links(src).join(cases, "case_id", "left_semi").join(clients, "client_id", "left_semi")


def interaction_rows(src: Sources, contact_cols: list[str] | None = None) -> DataFrame:
    """Live actions times the live client links of their live case (the fan-out grain).

    The contacts side is the large one; it is shuffled once on its case key.
    """
    contacts = src.live("contacts")
    cols = contact_cols if contact_cols is not None else [c for c in contacts.columns if c != "action_deleted_at"]
    acts = contacts.select(*[c for c in cols if c != "action_case_id"], F.col("action_case_id").alias("case_id"))
    return acts.join(live_case_clients(src), "case_id", "inner")


def interaction_grain(spark: SparkSession, root: str) -> DataFrame:
    """One row per live action and live client link of its live case (the fan-out grain)."""
    src = Sources(spark, root)
    return interaction_rows(src, ["action_id", "action_case_id", "action_date"]).select(
        "action_id", "case_id", "client_id", "action_date"
    )


def case_link_stats(src: Sources) -> DataFrame:
    """Per case: the number of live client link rows (its fan-out) and the
    smallest linked client id."""
    return live_case_clients(src).groupBy("case_id").agg(
        F.count(F.lit(1)).alias("links"), F.min("client_id").alias("min_client_id")
    )


def case_columns_from(src: Sources) -> DataFrame:
    """Per case with at least one live action and live client link: last action
    date, latest deadline, total minutes over the fanned-out rows, the notes of
    the latest action (null dates last, ties to the smallest action id), and
    the smallest client id.

    Every live action of a case fans out to the same k link rows, so the
    fanned-out maximum equals the per-action maximum and the fanned-out sum is
    k times the per-action sum. Actions are aggregated per case (partially,
    map-side, so a case holding a large share of all actions is combined
    before the shuffle) and never multiplied out.
    """
    date = F.col("action_date")
    per_case = (
        src.live("contacts")
        .select(F.col("action_case_id").alias("case_id"), "action_id", "action_date",
                "action_deadline_date", "action_duration_mins", "action_notes")
        .groupBy("case_id")
        .agg(
            F.max("action_date").alias("last_action_date"),
            F.max("action_deadline_date").alias("latest_deadline_date"),
            F.sum("action_duration_mins").alias("_minutes"),
            last_by_order(F.col("action_notes"), date.isNotNull(), date, -F.col("action_id")).alias(
                "last_action_info"
            ),
        )
    )
    return per_case.join(case_link_stats(src), "case_id", "inner").select(
        "case_id", "last_action_date", "latest_deadline_date",
        (F.col("_minutes") * F.col("links")).cast("bigint").alias("enquiry_time"),
        "last_action_info", "min_client_id",
    )


def case_window_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per case: last action date, latest deadline, total fanned-out minutes and latest notes."""
    return case_columns_from(Sources(spark, root)).drop("min_client_id")


def split_by_type(type_col: Column, routes: dict[str, list[tuple[str, Column]]]) -> list[Column]:
    """For each route label, output columns that take a value only when the
    type equals the label, ignoring case and trailing spaces."""
    key = fold_key(type_col)
    out = []
    for label, outputs in routes.items():
        for name, value in outputs:
            out.append(F.when(key == F.lit(label.lower()), value).alias(name))
    return out


def referral_signpost_columns() -> list[Column]:
    """Referral and signpost organisation and date columns routed by the raw action type."""
    org, when_ = F.col("action_referral_org"), F.col("action_referral_date")
    return split_by_type(
        F.col("action_type"),
        {
            "referral": [("referral_agency", org), ("referral_date", when_)],
            "signpost": [("signpost_agency", org), ("signpost_date", when_)],
        },
    )


def split_referral_signpost(spark: SparkSession, root: str) -> DataFrame:
    """Each live action's organisation and date routed into referral or signpost columns."""
    src = Sources(spark, root)
    return src.live("contacts").select("action_id", *referral_signpost_columns())


def staff_attributes(src: Sources) -> DataFrame:
    """Live staff by name key (case and edge white space folded): smallest
    non-null access level and site."""
    return (
        src.live("staff")
        .groupBy(fold_ws_key("staff_username").alias("_staff_key"))
        .agg(
            F.min("staff_access_level").alias("staff_access_level"),
            F.min("staff_primary_site").alias("staff_site"),
        )
    )


def action_staff_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The acting staff member's access level and site for each live action."""
    src = Sources(spark, root)
    acts = src.live("contacts").select("action_id", fold_ws_key("action_by").alias("_staff_key"))
    return acts.join(staff_attributes(src), "_staff_key", "left").select(
        "action_id", "staff_access_level", "staff_site"
    )


# ---------------------------------------------------------------- the flat table

# Flat column name -> pivot column it comes from, in output order.
_CLIENT_OUT = [
    ("surname", "surname"), ("first_names", "first_names"), ("date_of_birth", "date_of_birth"),
    ("nationality", "nationality"), ("gender", "gender"), ("gender_assigned_at_birth", "gender_at_birth"),
    ("ethnic_origin", "ethnic_origin"), ("religion", "religion"), ("marital_status", "marital_status"),
    ("sexual_orientation", "sexual_orientation"), ("disability", "disability"),
    ("spoken_language", "spoken_language"), ("english_proficiency", "english_proficiency"),
    ("date_of_arrival", "date_of_arrival"), ("employment_status", "employment_status"),
    ("housing_status", "housing_status"), ("housing_provider", "housing_provider"),
    ("client_immigration_status", "immigration_status"),
    ("client_immigration_status_grant_date", "status_date_granted"),
    ("client_immigration_status_expiry_date", "status_expiry_date"),
    ("inbound_referral_agency", "referral_source"), ("inbound_signpost_route", "referral_route"),
    ("client_project_tag", "project_tag"),
]
# The thirteen personal columns that the analytics view leaves out.
PII_COLUMNS = [
    "mobile_number", "email", "house_number", "address_line_1", "address_line_2", "post_code",
    "town", "known_as", "nino", "ho_ref_number", "nass_ref_number", "next_of_kin_name",
    "next_of_kin_contact_number",
]
_PII_OUT = [
    ("mobile_number", "mobile_number"), ("email", "email"), ("house_number", "house_number"),
    ("address_line_1", "address_line_1"), ("address_line_2", "address_line_2"),
    ("post_code", "post_code"), ("town", "town"), ("known_as", "known_as"),
    ("nino", "national_insurance_no"), ("ho_ref_number", "home_office_ref"),
    ("nass_ref_number", "asylum_support_ref"), ("next_of_kin_name", "next_of_kin_name"),
    ("next_of_kin_contact_number", "next_of_kin_contact"),
]
_CASE_OUT = [
    ("enquiry_reference", "case_id"), ("enquiry_date", "case_date"),
    ("enquiry_created_by", "case_created_by"), ("enquiry_type", "case_type"),
    ("enquiry_owner", "case_owner"), ("previous_owners", "previous_owners"),
    ("enquiry_immigration_status", "case_current_status"),
    ("current_status_grant_date", "case_status_grant_date"),
    ("current_status_expiry_date", "case_status_expiry_date"),
    ("consent_type", "case_consent_type"), ("q1_answer", "case_q1_answer"),
    ("q2_answer", "case_q2_answer"), ("q3_answer", "case_q3_answer"),
    ("desired_outcome", "case_desired_outcome"), ("enquiry_info", "case_notes"),
    ("actual_outcome", "case_actual_outcome"), ("outcome_reason", "case_outcome_reason"),
    ("enquiry_closed_date", "case_closed_at"), ("enquiry_closed_by", "case_closed_by"),
    ("enquiry_project_tag", "case_project_tag"),
    ("how_did_they_hear_about_us", "case_referral_source"),
    ("referral_signposting_source", "case_signpost_source"),
    ("vulnerabilities", "case_vulnerabilities"),
]
_ACTION_OUT = [
    ("action_date", "action_date"), ("action_by", "action_by"), ("action_type", "action_type"),
    ("action_time", "action_duration_mins"), ("action_info", "action_notes"),
    ("action_deadline_date", "action_deadline_date"),
    ("referral_agency", "referral_agency"), ("referral_date", "referral_date"),
    ("signpost_agency", "signpost_agency"), ("signpost_date", "signpost_date"),
    ("staff_access_level", "staff_access_level"), ("staff_site", "staff_site"),
    ("last_action_date", "last_action_date"), ("latest_deadline_date", "latest_deadline_date"),
    ("enquiry_time", "enquiry_time"), ("last_action_info", "last_action_info"),
]

FLAT_COLUMNS = (
    ["client_reference", "household_reference", "is_main_client", "client_added_date", "client_added_by"]
    + [o for o, _ in _CLIENT_OUT]
    + [o for o, _ in _PII_OUT]
    + [o for o, _ in _CASE_OUT]
    + [o for o, _ in _ACTION_OUT]
)


def _named(pairs: list[tuple[str, str]]) -> list[Column]:
    return [F.col(src).alias(out) for out, src in pairs]


def interaction_sides(src: Sources) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three inputs of the flat table, already in flat column names.

    * actions: one row per live action, with the routed referral/signpost
      columns and the staff match key (both from the raw values);
    * links: one row per live link of a live case to a live client, carrying
      every client and case column (pivots, household, owners, per-case
      columns), all reduced to one row per key before this join;
    * staff: acting-staff attributes by staff key (fixed size).
    """
    contacts = src.live("contacts")
    actions = contacts.select(
        "action_id",
        F.col("action_case_id").alias("_case_id"),
        fold_ws_key("action_by").alias("_staff_key"),
        *_named([(o, s) for o, s in _ACTION_OUT if s.startswith("action_")]),
        *[c for c in referral_signpost_columns()],
    )
    clients = src.live("client_records").join(household_reference_from(src), "client_id", "left")
    clients = clients.join(pivot_client_attributes_from(src), "client_id", "left").select(
        F.col("client_id").alias("_client_id"),
        F.col("client_id").alias("client_reference"),
        F.col("household_ref").alias("household_reference"),
        F.col("is_primary_client").alias("is_main_client"),
        F.col("created_at").alias("client_added_date"),
        F.col("created_by").alias("client_added_by"),
        *_named(_CLIENT_OUT + _PII_OUT),
    )
    case_pivot = pivot_case_attributes_from(src).select(
        "case_id",
        F.col("project_tag").alias("case_project_tag"),
        F.col("referral_source").alias("case_referral_source"),
        F.col("signpost_source").alias("case_signpost_source"),
        F.col("vulnerabilities").alias("case_vulnerabilities"),
    )
    cases = (
        src.live("cases")
        .join(case_pivot, "case_id", "left")
        .join(previous_owners_from(src), "case_id", "left")
        .join(case_columns_from(src).drop("min_client_id"), "case_id", "inner")
        .select(
            F.col("case_id").alias("_case_id"),
            *_named(_CASE_OUT),
            *[F.col(c) for c in ("last_action_date", "latest_deadline_date", "enquiry_time", "last_action_info")],
        )
    )
    # the inner joins to live clients and live cases restrict the links themselves
    links = (
        live_links(src)
        .select(F.col("case_id").alias("_case_id"), F.col("client_id").alias("_client_id"))
        .join(cases, "_case_id", "inner")
        .join(clients, "_client_id", "inner")  # last, as in live_case_clients
        .drop("_client_id")
    )
    return actions, links, staff_attributes(src)


def build_interactions_from(src: Sources, staged: bool = False, with_action_id: bool = False) -> DataFrame:
    """The 80-column flat interaction table: one row per live action and live
    client link of its live case, with client and case pivots, household,
    owner history, acting staff attributes and the per-case columns.

    The large actions side is shuffled once, on its case key, against the
    pre-joined link side; AQE's skew join splits a case holding a large share
    of all actions. With ``staged`` each side is staged (typed, proper-cased,
    trimmed, control-stripped) before the join, which gives the same table as
    staging the joined result but touches each action once, not once per link.
    """
    actions, links, staff = interaction_sides(src)
    if staged:
        actions, links, staff = stage(actions), stage(links), stage(staff)
    flat = actions.join(staff, "_staff_key", "left").join(links, "_case_id", "inner")
    cols = (["action_id"] if with_action_id else []) + FLAT_COLUMNS
    return flat.select(*cols)


def build_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The 80-column flat interaction table."""
    return build_interactions_from(Sources(spark, root))


def analytics_view(df: DataFrame, pii_cols: list[str] | None = None) -> DataFrame:
    """The flat table without its personal columns; an unknown name is an error."""
    drop = PII_COLUMNS if pii_cols is None else pii_cols
    unknown = [c for c in drop if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return df.drop(*drop)


def analytics_view_query(spark: SparkSession, root: str) -> DataFrame:
    """The flat interaction table without its personal columns (67 columns)."""
    return analytics_view(build_interactions(spark, root))


def pivot_client_attributes(spark: SparkSession, root: str) -> DataFrame:
    """One row per client with the 36 client EAV fields (greatest live value each)."""
    return pivot_client_attributes_from(Sources(spark, root))


def pivot_case_attributes(spark: SparkSession, root: str) -> DataFrame:
    """One row per case with the five case EAV fields (greatest live value each)."""
    return pivot_case_attributes_from(Sources(spark, root))


def household_reference(spark: SparkSession, root: str) -> DataFrame:
    """Household of each live client."""
    return household_reference_from(Sources(spark, root))


def previous_owners(spark: SparkSession, root: str) -> DataFrame:
    """Previous owners of each case as one comma-separated text."""
    return previous_owners_from(Sources(spark, root))


# ---------------------------------------------------------------- SQL statements of the same results
# DuckDB SQL over the source tables, used to check the jobs above.

# Live actions times live client links of their live case.
INTERACTION_GRAIN_SQL = """
SELECT a.action_id, a.action_case_id AS case_id, l.link_client_id AS client_id, a.action_date
FROM contacts a
JOIN cases c ON c.case_id = a.action_case_id AND c.case_deleted_at IS NULL
JOIN case_client_link l ON l.link_case_id = c.case_id AND l.link_deleted_at IS NULL
JOIN client_records r ON r.client_id = l.link_client_id AND r.client_deleted_at IS NULL
WHERE a.action_deleted_at IS NULL
"""

# Greatest live value of each case EAV field per case.
PIVOT_CASE_ATTRIBUTES_SQL = """
SELECT case_attr_case_id AS case_id,
  max(CASE WHEN lower(rtrim(case_attr_field, ' ')) = 'project tag' THEN case_attr_value END) AS project_tag,
  max(CASE WHEN lower(rtrim(case_attr_field, ' ')) = 'project tag 2' THEN case_attr_value END) AS project_tag_2,
  max(CASE WHEN lower(rtrim(case_attr_field, ' ')) = 'referral source' THEN case_attr_value END) AS referral_source,
  max(CASE WHEN lower(rtrim(case_attr_field, ' ')) = 'signpost source' THEN case_attr_value END) AS signpost_source,
  max(CASE WHEN lower(rtrim(case_attr_field, ' ')) = 'vulnerabilities' THEN case_attr_value END) AS vulnerabilities
FROM case_attributes
WHERE case_attr_deleted_at IS NULL
GROUP BY case_attr_case_id
"""

# Previous owners of each case, sorted, repeats kept.
PREVIOUS_OWNERS_SQL = """
SELECT hist_case_id AS case_id,
  string_agg(hist_previous_owner, ', ' ORDER BY hist_previous_owner) AS previous_owners
FROM case_ownership_history
GROUP BY hist_case_id
"""

# Latest live household link of each live client, else its own id for a main client.
HOUSEHOLD_REFERENCE_SQL = """
WITH ranked AS (
  SELECT rel_client_id, rel_household_ref_id,
    row_number() OVER (PARTITION BY rel_client_id
                       ORDER BY rel_created_at DESC NULLS LAST, rel_household_ref_id ASC NULLS LAST) AS rn
  FROM client_relationships WHERE rel_deleted_at IS NULL
)
SELECT c.client_id,
  COALESCE(r.rel_household_ref_id, CASE WHEN c.is_primary_client = 1 THEN c.client_id END) AS household_ref
FROM client_records c
LEFT JOIN ranked r ON r.rel_client_id = c.client_id AND r.rn = 1
WHERE c.client_deleted_at IS NULL
"""

# Organisation and date routed by the raw action type.
SPLIT_REFERRAL_SIGNPOST_SQL = """
SELECT action_id,
  CASE WHEN lower(rtrim(action_type, ' ')) = 'referral' THEN action_referral_org END AS referral_agency,
  CASE WHEN lower(rtrim(action_type, ' ')) = 'referral' THEN action_referral_date END AS referral_date,
  CASE WHEN lower(rtrim(action_type, ' ')) = 'signpost' THEN action_referral_org END AS signpost_agency,
  CASE WHEN lower(rtrim(action_type, ' ')) = 'signpost' THEN action_referral_date END AS signpost_date
FROM contacts WHERE action_deleted_at IS NULL
"""

# Per-case columns over the fanned-out interaction rows.
CASE_WINDOW_COLUMNS_SQL = """
WITH g AS (
  SELECT a.action_case_id AS case_id, a.action_id, a.action_date, a.action_deadline_date,
         a.action_duration_mins, a.action_notes
  FROM contacts a
  JOIN cases c ON c.case_id = a.action_case_id AND c.case_deleted_at IS NULL
  JOIN case_client_link l ON l.link_case_id = c.case_id AND l.link_deleted_at IS NULL
  JOIN client_records r ON r.client_id = l.link_client_id AND r.client_deleted_at IS NULL
  WHERE a.action_deleted_at IS NULL
)
SELECT case_id, max(action_date) AS last_action_date, max(action_deadline_date) AS latest_deadline_date,
  CAST(sum(action_duration_mins) AS BIGINT) AS enquiry_time,
  (array_agg(action_notes ORDER BY action_date DESC NULLS LAST, action_id ASC))[1] AS last_action_info
FROM g GROUP BY case_id
"""

# The Unicode white-space characters as a DuckDB string expression.
WHITE_SPACE_SQL = " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE)

# Acting staff attributes of each live action (names folded for case and edge white space).
ACTION_STAFF_ATTRIBUTES_SQL = f"""
WITH s AS (
  SELECT lower(trim(staff_username, {WHITE_SPACE_SQL})) AS k, min(staff_access_level) AS staff_access_level,
         min(staff_primary_site) AS staff_site
  FROM staff WHERE staff_deleted_at IS NULL GROUP BY 1
)
SELECT a.action_id, s.staff_access_level, s.staff_site
FROM contacts a LEFT JOIN s ON s.k = lower(trim(a.action_by, {WHITE_SPACE_SQL}))
WHERE a.action_deleted_at IS NULL
"""
