"""Vocabulary cleaners: raw free text -> controlled label, a quality signal, or
null for a value no rule covers yet (so it surfaces for review).

Each cleaner adds a column to any DataFrame. Rules are native expressions
(``isin`` becomes a hash-set lookup) plus broadcast joins to fixed-size rule
tables and the controlled lists, so cleaning never shuffles the rows being
cleaned. The ``*_map`` jobs apply the same cleaner to the distinct raw values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import rules as R
from starmart.functions.text import clean_then_trim, fold_ws_key, stage_text, strip_control, trim_ws
from starmart.operators.reshape import pivot_client_attributes_from
from starmart.sources.tables import Sources, live_rows

def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- controlled lists

def controlled_labels_from(lookups: DataFrame) -> DataFrame:
    """Active labels per lookup group; false and null flags are excluded."""
    return live_rows(lookups, active="is_active").select("lookup_group", "label").distinct()


def controlled_labels(spark: SparkSession, root: str) -> DataFrame:
    """Active labels of each controlled list."""
    return controlled_labels_from(Sources(spark, root).table("lookups"))


def _labels(lookups: DataFrame, group: str, alias: str) -> DataFrame:
    """Active labels of one group, one row per label. Grouping makes the
    label a known unique key, so a join whose output is unused is removed."""
    active = live_rows(lookups, active="is_active").filter(F.col("lookup_group") == group)
    return active.select(F.col("label").alias(alias)).distinct()


def _rule_table(spark: SparkSession, rows: list[tuple[str, str]], key: str, label: str) -> DataFrame:
    """A key -> label rule table, grouped so the key is known unique (the first
    listed label of a repeated key wins)."""
    seen: dict[str, str] = {}
    for k, v in rows:
        seen.setdefault(k, v)
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField(label, T.StringType())])
    table = spark.createDataFrame(list(seen.items()), schema)
    return table.groupBy(key).agg(F.max(label).alias(label))


def _match_label(df: DataFrame, raw: Column, labels: DataFrame, alias: str) -> DataFrame:
    """Exact, case-sensitive left lookup of the raw value in a controlled list."""
    return df.join(labels, raw == F.col(alias), "left")


def _match_alias(df: DataFrame, key: Column, table: DataFrame, key_name: str) -> DataFrame:
    return df.join(F.broadcast(table), key == F.col(key_name), "left")


# ---------------------------------------------------------------- gender

def first_rule(typed: Column, plain: Column, rules: list[R.ValueRule]) -> Column:
    """(label, reason) of the first rule that a value meets, null when it meets none."""
    decided = F.lit(None)
    for rule in reversed(rules):
        form = plain if rule.plain else typed
        tests = [form.isin(rule.words)] if rule.words else []
        tests += [form.rlike(rule.pattern)] if rule.pattern else []
        outcome = F.struct(F.lit(rule.label).alias("label"), F.lit(rule.reason).cast("string").alias("reason"))
        decided = F.when(reduce(lambda a, b: a | b, tests), outcome).otherwise(decided)
    return decided


def with_gender_clean(df: DataFrame, raw: str, out: str, reason: str | None = None) -> DataFrame:
    """Gender label, quality signal or null, by the ordered rules of ``GENDER_RULES``.

    With ``reason``, a column of that name says what an invalid value is instead of a gender.
    Both forms of the value are columns of their own, so each is computed once per row.
    """
    df = df.withColumn("_typed", F.coalesce(F.lower(strip_control(trim_ws(F.col(raw)))), F.lit("")))
    df = df.withColumn("_plain", trim_ws(F.translate("_typed", R.GENDER_PUNCTUATION, "")))
    df = df.withColumn("_rule", first_rule(F.col("_typed"), F.col("_plain"), R.GENDER_RULES))
    added = {out: F.col("_rule.label")} | ({reason: F.col("_rule.reason")} if reason else {})
    return df.withColumns(added).drop("_typed", "_plain", "_rule")


# ---------------------------------------------------------------- nationality

def with_nationality_clean(
    df: DataFrame, raw: str, out: str, lookups: DataFrame,
    aliases: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """Active label (exact) > blank -> Missing entry > alias on lower(trim(raw)) > null."""
    spark = df.sparkSession
    table = _rule_table(spark, list(aliases or R.nationality_aliases()), "_nat_key", "_nat_alias")
    r = F.col(raw)
    joined = _match_label(df, r, _labels(lookups, "nationality", "_nat_label"), "_nat_label")
    joined = _match_alias(joined, F.lower(trim_ws(r)), table, "_nat_key")
    clean = F.coalesce(
        F.col("_nat_label"),
        F.when(r.isNull() | (trim_ws(r) == ""), F.lit(R.MISSING)),
        F.col("_nat_alias"),
    )
    return joined.withColumn(out, clean).drop("_nat_label", "_nat_key", "_nat_alias")


# ---------------------------------------------------------------- employment

def employment_rules(v: Column) -> Column:
    """Employment rules on ``v`` = lower(trim(clean(raw))), without the controlled list."""
    rule = F.when(v.isNull() | (v == "") | v.isin(R.EMPLOYMENT_MISSING_WORDS), F.lit(R.MISSING))
    for phrase, label in R.EMPLOYMENT_PHRASES.items():
        rule = rule.when(v == phrase, F.lit(label))
    return (
        rule
        .when(v.isin(R.EMPLOYMENT_JOB_SEEKER), F.lit("Job Seeker"))
        .when(v.isin(R.EMPLOYMENT_EMPLOYED), F.lit("Employed"))
        .when(v.isin(R.EMPLOYMENT_NOISE), F.lit(R.INVALID))
    )


def with_employment_clean(df: DataFrame, raw: str, out: str, lookups: DataFrame) -> DataFrame:
    """Active label (exact) wins; otherwise the employment rules."""
    joined = _match_label(df, F.col(raw), _labels(lookups, "employment_status", "_emp_label"), "_emp_label")
    joined = joined.withColumn("_emp_v", F.lower(clean_then_trim(F.col(raw))))
    clean = F.coalesce(F.col("_emp_label"), employment_rules(F.col("_emp_v")))
    return joined.withColumn(out, clean).drop("_emp_label", "_emp_v")


# ---------------------------------------------------------------- action type

def with_action_type_clean(
    df: DataFrame, raw: str, out: str, lookups: DataFrame,
    aliases: dict[str, str] | None = None, topics: tuple[str, ...] | None = None,
) -> DataFrame:
    """Blank -> Missing entry > active label (exact) > channel alias > service topic
    -> Invalid entry > null. Aliases and topics match lower(trim(clean(raw)))."""
    spark = df.sparkSession
    alias_rows = list((aliases or R.ACTION_TYPE_ALIASES).items())
    table = _rule_table(spark, alias_rows, "_act_key", "_act_alias")
    topic_list = list(topics or R.action_type_topics())
    r = F.col(raw)
    joined = df.withColumn("_act_v", F.lower(clean_then_trim(r)))
    v = F.col("_act_v")
    joined = _match_label(joined, r, _labels(lookups, "action_type", "_act_label"), "_act_label")
    joined = _match_alias(joined, v, table, "_act_key")
    clean = (
        F.when(r.isNull() | (v == ""), F.lit(R.MISSING))
        .when(F.col("_act_label").isNotNull(), F.col("_act_label"))
        .when(F.col("_act_alias").isNotNull(), F.col("_act_alias"))
        .when(v.isin(topic_list), F.lit(R.INVALID))
    )
    return joined.withColumn(out, clean).drop("_act_label", "_act_key", "_act_alias", "_act_v")


# ---------------------------------------------------------------- other client columns

# Client columns without rules of their own, and their pivot source. The source's
# name in words is the field that controlled lists and variants are kept under.
OTHER_CLIENT_COLUMNS = [
    ("ethnic_origin", "ethnic_origin"), ("spoken_language", "spoken_language"),
    ("english_proficiency", "english_proficiency"), ("housing_status", "housing_status"),
    ("housing_provider", "housing_provider"), ("client_immigration_status", "immigration_status"),
    ("marital_status", "marital_status"), ("sexual_orientation", "sexual_orientation"),
    ("religion", "religion"), ("disability", "disability"),
]


def with_staged_columns(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Staged values of several (output, raw) columns, blank ones as Missing entry."""
    df = df.withColumns({f"_std_{o}": stage_text(r) for o, r in columns})
    return df.withColumns({
        o: F.when(F.col(f"_std_{o}").isNull() | (F.col(f"_std_{o}") == ""), F.lit(R.MISSING))
        .otherwise(F.col(f"_std_{o}"))
        for o, _ in columns
    }).drop(*[f"_std_{o}" for o, _ in columns])


def standardize(values: DataFrame, labels: DataFrame, variants: DataFrame) -> DataFrame:
    """Add ``clean_value`` to rows of (field, raw_value), for any number of fields at once.

    `labels` (field, label) holds each field's current labels, `variants` (field, value, label)
    known spellings. A blank value is a Missing entry. A value that is a label stays. A variant,
    whatever its case and outer space, gives its label, or Invalid entry when it has none. Any
    other value is null, for review; so is a variant of labels that are no longer current, or
    of several.
    """
    current = labels.select("field", "label").distinct()
    decided = (
        variants.select("field", fold_ws_key("value").alias("_key"), "label")
        .join(F.broadcast(current.withColumn("_current", F.lit(True))), ["field", "label"], "left")
        .groupBy("field", "_key").agg(
            F.collect_set(F.when(F.col("_current"), F.col("label"))).alias("_found"), F.bool_and(F.col("label").isNull()).alias("_none"))
        .select("field", "_key", F.when(F.size("_found") == 1, F.element_at("_found", 1)).when(F.col("_none"), F.lit(R.INVALID)).alias("_variant"))
    )
    staged = values.withColumn("_staged", stage_text("raw_value")).withColumn("_key", fold_ws_key("_staged"))
    joined = staged.join(F.broadcast(current.withColumnRenamed("label", "_staged").withColumn("_listed", F.lit(True))), ["field", "_staged"], "left")
    return joined.join(F.broadcast(decided), ["field", "_key"], "left").withColumn(
        "clean_value",
        F.when(F.coalesce(F.col("_staged"), F.lit("")) == "", F.lit(R.MISSING)).when(F.col("_listed"), F.col("_staged")).otherwise(F.col("_variant")),
    ).drop("_staged", "_key", "_listed", "_variant")


def client_field_labels(src: Sources) -> DataFrame:
    """Current labels (field, label) of the controlled client fields."""
    return live_rows(src.table("client_lists"), active="list_is_active").select(F.col("list_field").alias("field"), F.col("list_label").alias("label"))


def clean_other_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw value of ten client columns, how many clients have it, and its clean value.

    The columns are turned into rows and counted before any rule is looked up, so one pair of
    joins to fixed-size tables serves all of them.
    """
    src = Sources(spark, root)
    pairs = [F.struct(F.lit(out).alias("column_name"), F.lit(raw.replace("_", " ").title()).alias("field"), F.col(raw).alias("raw_value")) for out, raw in OTHER_CLIENT_COLUMNS]
    values = pivot_client_attributes_from(src).select(F.inline(F.array(*pairs))).groupBy("column_name", "field", "raw_value").agg(F.count(F.lit(1)).alias("clients"))
    variants = src.table("client_variants").select(
        F.col("variant_field").alias("field"), F.col("variant_value").alias("value"), F.col("variant_label").alias("label"))
    return standardize(values, client_field_labels(src), variants).select("column_name", "raw_value", "clean_value", "clients")


# ---------------------------------------------------------------- value maps

def _distinct(df: DataFrame, col: str, raw_name: str) -> DataFrame:
    return df.select(F.col(col).alias(raw_name)).distinct()


def clean_gender_map(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw gender value with its label, signal or null."""
    pivot = pivot_client_attributes_from(Sources(spark, root))
    return with_gender_clean(_distinct(pivot, "gender", "gender_raw"), "gender_raw", "gender_clean")


def explain_invalid_genders(spark: SparkSession, root: str) -> DataFrame:
    """Each gender value judged invalid, how many clients have it, and what it is instead."""
    values = pivot_client_attributes_from(Sources(spark, root)).groupBy(F.col("gender").alias("gender_raw"))
    judged = with_gender_clean(values.agg(F.count(F.lit(1)).alias("clients")), "gender_raw", "_clean", "reason")
    return judged.filter(F.col("_clean") == R.INVALID).select("gender_raw", "clients", "reason")


def clean_nationality_map(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw nationality with its label, signal or null."""
    src = Sources(spark, root)
    values = _distinct(pivot_client_attributes_from(src), "nationality", "nationality_raw")
    return with_nationality_clean(values, "nationality_raw", "nationality_clean", src.table("lookups"))


def clean_employment_map(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw employment status with its label, signal or null."""
    src = Sources(spark, root)
    values = _distinct(pivot_client_attributes_from(src), "employment_status", "employment_raw")
    return with_employment_clean(values, "employment_raw", "employment_clean", src.table("lookups"))


def staged_action_types(src: Sources) -> DataFrame:
    """Staged action types of live actions."""
    return src.live("contacts").select(stage_text("action_type").alias("action_type_raw"))


def clean_action_type_map(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct staged action type with its channel label, signal or null."""
    src = Sources(spark, root)
    values = staged_action_types(src).distinct()
    return with_action_type_clean(values, "action_type_raw", "action_type_clean", src.table("lookups"))


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Raw values whose clean value is null, with how many clients (or live
    actions, for the action type) hold each one. Counting happens before
    cleaning, so each cleaner runs once per distinct value."""
    src = Sources(spark, root)
    lookups = src.table("lookups")
    pivot = pivot_client_attributes_from(src)

    def counted(df: DataFrame, col: str) -> DataFrame:
        return df.groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("occurrences"))

    parts = [
        with_gender_clean(counted(pivot, "gender"), "raw_value", "clean").withColumn("column_name", F.lit("gender")),
        with_nationality_clean(counted(pivot, "nationality"), "raw_value", "clean", lookups)
        .withColumn("column_name", F.lit("nationality")),
        with_employment_clean(counted(pivot, "employment_status"), "raw_value", "clean", lookups)
        .withColumn("column_name", F.lit("employment_status")),
        with_action_type_clean(counted(staged_action_types(src), "action_type_raw"), "raw_value", "clean", lookups)
        .withColumn("column_name", F.lit("action_type")),
    ]
    queue = reduce(DataFrame.unionByName, [p.select("column_name", "raw_value", "occurrences", "clean") for p in parts])
    return queue.filter(F.col("clean").isNull()).select(
        "column_name", "raw_value", F.col("occurrences").cast("bigint").alias("occurrences")
    )


# ---------------------------------------------------------------- suggestions

def _deletions(text: Column) -> Column:
    """The text without each one of its characters."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def within_two_deletions(text: Column) -> Column:
    """The text and what is left of it after taking out one or two characters."""
    some = lambda t: F.when(F.length(t) > 0, _deletions(t)).otherwise(F.array(t))
    return F.array_distinct(F.concat(F.array(text), some(text), F.flatten(F.transform(some(text), some))))


def nearest_labels(values: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``suggested_label`` and ``edits`` to rows of (column_name, raw_value).

    `edits` is the smallest number of characters to insert, delete or replace that turns the
    value into one of `labels` (column_name, label), if it is at most two; case, outer white space
    and control characters don't count. `suggested_label` is that label, null if several are as near.

    Two texts within two edits of each other have a text in common once up to two characters are
    taken out of each, so candidates are found by equality and only they are compared.
    """
    plain = lambda c: fold_ws_key(stage_text(c))
    known = labels.select("column_name", "label", plain("label").alias("_to")).distinct()
    typed = values.select("column_name", "raw_value", plain("raw_value").alias("_from"))
    # Text that is longer than any label by over two characters has no candidates and needs no keys.
    longest = known.agg(F.max(F.length("_to"))).scalar()
    keys = typed.where(F.length("_from") <= longest + 2).select("column_name", "_from").distinct().select("*", F.explode(within_two_deletions(F.col("_from"))).alias("_key"))
    near = known.select("*", F.explode(within_two_deletions(F.col("_to"))).alias("_key"))
    best = (
        keys.join(near, ["column_name", "_key"]).select("column_name", "_from", "label", F.levenshtein("_from", "_to").alias("edits")).where("edits <= 2")
        .groupBy("column_name", "_from", "edits").agg(F.collect_set("label").alias("_labels"))
        .groupBy("column_name", "_from").agg(F.min(F.struct("edits", "_labels")).alias("_best"))
    )
    return typed.join(best, ["column_name", "_from"], "left").select(
        "column_name", "raw_value", F.when(F.size("_best._labels") == 1, F.element_at("_best._labels", 1)).alias("suggested_label"), F.col("_best.edits").alias("edits"))


def suggest_labels(spark: SparkSession, root: str) -> DataFrame:
    """For each raw value that no cleaner covers, the label that it is probably meant to be."""
    src = Sources(spark, root)
    others = clean_other_columns(spark, root).where("clean_value IS NULL").select("column_name", "raw_value")
    fields = F.create_map(*[F.lit(x) for out, raw in OTHER_CLIENT_COLUMNS for x in (raw.replace("_", " ").title(), out)])
    labels = client_field_labels(src).select(fields[F.col("field")].alias("column_name"), "label")
    lists = controlled_labels_from(src.table("lookups")).withColumnRenamed("lookup_group", "column_name")
    genders = spark.createDataFrame([("gender", g) for g in R.GENDER_LABELS], "column_name string, label string")
    return nearest_labels(review_queue(spark, root).select("column_name", "raw_value").unionByName(others), labels.unionByName(lists).unionByName(genders))


def apply_value_map(df: DataFrame, col: str, value_map: DataFrame, raw_col: str, clean_col: str, out: str) -> DataFrame:
    """Join a raw -> clean value map back onto rows; a null raw value matches the
    map's null row. The map is reduced to one row per raw value first, so the
    join never multiplies rows."""
    m = value_map.groupBy(F.col(raw_col).alias("_vm_raw")).agg(F.max(clean_col).alias("_vm_clean"))
    joined = df.join(m, F.col(col).eqNullSafe(F.col("_vm_raw")), "left")
    return joined.withColumn(out, F.col("_vm_clean")).drop("_vm_raw", "_vm_clean")


def sort_value_map(df: DataFrame, col: str) -> DataFrame:
    """A value map in ascending order of its clean value, nulls (unmapped) first."""
    return df.orderBy(F.col(col).asc_nulls_first())


# Active labels of the controlled lists, in SQL (DuckDB), for checking controlled_labels.
CONTROLLED_LABELS_SQL = "SELECT DISTINCT lookup_group, label FROM lookups WHERE is_active"
