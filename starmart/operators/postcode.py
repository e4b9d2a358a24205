"""Postcode repair and enrichment.

Free-typed client postcodes are normalised, validated, repaired (letter/digit
confusions and a Welsh ``LL`` ending), then enriched with local authority,
ward and region from a gazetteer table and a hand-kept cache. Enrichment is a
join; the gazetteer and cache are small reference tables, so the planner's
size check broadcasts them. Cleaning works on distinct raw values only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import rules as R
from starmart.functions.text import trim_ws
from starmart.operators.reshape import pivot_client_attributes_from
from starmart.sources import releases
from starmart.sources.storage import table_dir
from starmart.sources.tables import Sources

_VALID = r"^[^ ]+ [0-9]([A-Z][A-Z]|[0-9][A-Z]|[A-Z][0-9])$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def format_outward_inward(s: Column) -> Column:
    """Put one space before the last three characters when more than three remain."""
    n = F.length(s)
    return F.when(n > 3, F.concat(F.left(s, n - 3), F.lit(" "), F.right(s, F.lit(3)))).otherwise(s)


def normalize_postcode(raw: Column | str) -> Column:
    """Upper-case, cut before the first ``(``, ``/`` or ``-``, keep A-Z and 0-9,
    then space before the last three characters."""
    cut = F.regexp_extract(F.upper(_c(raw)), r"^[^(/\-]*", 0)
    return format_outward_inward(F.regexp_replace(cut, "[^A-Z0-9]", ""))


def is_valid_postcode(c: Column) -> Column:
    """A space, and an inward part of digit-letter-letter, digit-digit-letter or
    digit-letter-digit. The outward part is not checked."""
    return F.coalesce(c.rlike(_VALID), F.lit(False))


def with_final_postcode(df: DataFrame, raw: str, out: str = "final_postcode") -> DataFrame:
    """Blank -> Missing entry; valid as normalised; valid after O->0, I->1, L->1
    over the whole code; an ``LL`` ending rescued from the uncut raw value;
    else Invalid entry. Intermediate forms are staged as columns."""
    r = F.col(raw)
    df = df.withColumns({
        "_pc_clean": normalize_postcode(r),
        "_pc_stripped": F.regexp_replace(F.upper(trim_ws(r)), "[^A-Z0-9]", ""),
    })
    clean, stripped = F.col("_pc_clean"), F.col("_pc_stripped")
    df = df.withColumn("_pc_repaired", format_outward_inward(F.translate(F.regexp_replace(clean, " ", ""), "OIL", "011")))
    repaired = F.col("_pc_repaired")
    n = F.length(stripped)
    inward = F.right(stripped, F.lit(3))
    outward = F.left(stripped, n - 3)
    rescued = (n > 3) & inward.endswith("LL") & (F.length(outward) >= 2) & outward.rlike("[0-9]")
    final = (
        F.when(r.isNull() | (trim_ws(r) == ""), F.lit(R.MISSING))
        .when(is_valid_postcode(clean), clean)
        .when(is_valid_postcode(repaired), repaired)
        .when(F.coalesce(rescued, F.lit(False)), F.concat(outward, F.lit(" "), inward))
        .otherwise(F.lit(R.INVALID))
    )
    return df.withColumn(out, final).drop("_pc_clean", "_pc_stripped", "_pc_repaired")


def _raw_postcodes(src: Sources) -> DataFrame:
    return pivot_client_attributes_from(src).select(F.col("post_code").alias("post_code_raw")).distinct()


def normalize_postcodes(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw client postcode in its normalised written form."""
    values = _raw_postcodes(Sources(spark, root))
    return values.select("post_code_raw", normalize_postcode("post_code_raw").alias("clean_postcode"))


def validate_postcodes_from(values: DataFrame) -> DataFrame:
    """Final postcode form or quality signal for each raw postcode row."""
    return with_final_postcode(values, "post_code_raw").select("post_code_raw", "final_postcode")


def validate_postcodes(spark: SparkSession, root: str) -> DataFrame:
    """Final postcode form or quality signal for each distinct raw client postcode."""
    return validate_postcodes_from(_raw_postcodes(Sources(spark, root)))


# ---------------------------------------------------------------- reference tables

def cache_lookup(cache: DataFrame) -> DataFrame:
    """One row per exact final postcode; each column its smallest non-null value."""
    return cache.groupBy("final_postcode").agg(
        F.min("local_authority").alias("local_authority"),
        F.min("region").alias("region"),
        F.min("ward").alias("ward"),
    )


def load_postcode_cache(spark: SparkSession, root: str) -> DataFrame:
    """The hand-kept postcode cache as a lookup keyed by final postcode."""
    return cache_lookup(Sources(spark, root).table("postcode_cache"))


def postcode_key(c: Column) -> Column:
    """Match key: spaces removed, case ignored."""
    return F.upper(F.regexp_replace(c, " ", ""))


def infer_region(final: Column, region: Column) -> Column:
    """Gazetteer region, else Scotland or Wales by the outward letters, else null."""
    letters = F.regexp_replace(F.substring_index(final, " ", 1), "[^A-Z]", "")
    scot = "^(" + "|".join(R.SCOTTISH_PREFIXES) + ")"
    wales = "^(" + "|".join(R.WELSH_PREFIXES) + ")"
    return F.coalesce(
        region,
        F.when(letters.rlike(scot), F.lit("Scotland")).when(letters.rlike(wales), F.lit("Wales")),
    )


def _gazetteer_keyed(gazetteer: DataFrame) -> DataFrame:
    """One gazetteer row per match key (postcodes are unique, so this only
    makes the uniqueness known to the optimiser)."""
    return gazetteer.groupBy(postcode_key(F.col("postcode")).alias("_pc_key")).agg(
        F.max("admin_district").alias("_g_district"),
        F.max("admin_ward").alias("_g_ward"),
        F.max("region").alias("_g_region"),
    )


def enrich_postcodes(codes: DataFrame, gazetteer: DataFrame, cache: DataFrame) -> DataFrame:
    """Add postcode, local_authority, ward and region to rows with ``final_postcode``.

    Signals pass through to all four outputs; no gazetteer match (or no
    district) makes all four Invalid entry; a null ward alone is Invalid
    entry; a cached ward for the final postcode overrides the ward in all
    cases.
    """
    fp = F.col("final_postcode")
    signal = fp.isin(*R.SIGNALS)
    joined = codes.join(
        _gazetteer_keyed(gazetteer), F.when(~signal, postcode_key(fp)) == F.col("_pc_key"), "left"
    )
    cached = cache_lookup(cache).select(
        F.col("final_postcode").alias("_c_final"), F.col("ward").alias("_c_ward")
    )
    joined = joined.join(cached, fp == F.col("_c_final"), "left")
    found = F.col("_g_district").isNotNull()
    invalid = F.lit(R.INVALID)

    def pick(matched: Column) -> Column:
        return F.when(signal, fp).when(found, matched).otherwise(invalid)

    ward = pick(F.coalesce(F.col("_g_ward"), invalid))
    return joined.withColumns({
        "postcode": pick(fp),
        "local_authority": pick(F.col("_g_district")),
        "ward": F.coalesce(F.col("_c_ward"), ward),
        "region": pick(F.coalesce(infer_region(fp, F.col("_g_region")), invalid)),
    }).drop("_pc_key", "_g_district", "_g_ward", "_g_region", "_c_final", "_c_ward")


def build_locations_from(src: Sources) -> DataFrame:
    """Checked postcode and geography for each distinct raw client postcode."""
    codes = validate_postcodes_from(_raw_postcodes(src))
    return enrich_postcodes(codes, src.table("postcode_gazetteer"), src.table("postcode_cache")).select(
        "post_code_raw", "postcode", "local_authority", "ward", "region"
    )


def build_locations(spark: SparkSession, root: str) -> DataFrame:
    """Checked postcode, local authority, ward and region per distinct raw client postcode."""
    return build_locations_from(Sources(spark, root))


# ---------------------------------------------------------------- cache refresh

def resolve_cache_misses(codes: DataFrame, cache: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """New cache rows: well-formed final postcodes absent from the cache
    (ignoring spaces and case) that the gazetteer resolves with a district."""
    fp = F.col("final_postcode")
    wanted = codes.filter(fp.isNotNull() & ~fp.isin(*R.SIGNALS)).select("final_postcode").distinct()
    known = cache.select(postcode_key(F.col("final_postcode")).alias("_pc_key")).distinct()
    misses = wanted.withColumn("_pc_key", postcode_key(fp)).join(known, "_pc_key", "left_anti")
    resolved = misses.join(_gazetteer_keyed(gazetteer), "_pc_key", "inner").filter(
        F.col("_g_district").isNotNull()
    )
    return resolved.select(
        "final_postcode",
        F.col("_g_district").alias("local_authority"),
        F.coalesce(infer_region(fp, F.col("_g_region")), F.lit(R.INVALID)).alias("region"),
        F.col("_g_ward").alias("ward"),
    )


def merged_cache(codes: DataFrame, cache: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The existing cache rows plus the resolved cache misses."""
    cols = ["final_postcode", "local_authority", "region", "ward"]
    return cache.select(*cols).unionByName(resolve_cache_misses(codes, cache, gazetteer).select(*cols))


def write_cache(merged: DataFrame, path: str) -> DataFrame:
    """Write the merged cache as a full replacement and read it back.

    It goes to a new folder, so the cache being replaced can be the one that
    was read. The content depends only on the inputs, so a rerun after a stop
    gives the same rows; reading the written table as the next cache adds nothing.
    """
    spark = merged.sparkSession
    seen, folder = releases.latest(spark, path), releases.new_folder(path, "postcode_cache")
    merged.write.parquet(folder)
    releases.switch(spark, path, {"postcode_cache": [releases.Part(folder)]}, seen)
    return spark.read.parquet(folder)


def refresh_postcode_cache(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Add resolvable missing postcodes to the cache and write the new cache table."""
    src = Sources(spark, root)
    codes = validate_postcodes_from(_raw_postcodes(src))
    merged = merged_cache(codes, src.table("postcode_cache"), src.table("postcode_gazetteer"))
    return write_cache(merged, out_path or table_dir(spark, "postcode_cache", root))


# ---------------------------------------------------------------- corrections

def _masked(code: Column) -> Column:
    """The code once for each position, with that position blotted out."""
    return F.transform(F.sequence(F.lit(1), F.length(code)), lambda i: F.concat(
        F.substring(code, F.lit(1), i - 1), F.lit("*"), F.substring(code, i + 1, F.length(code))
    ))


def plain_postcode(code: Column | str) -> Column:
    """A postcode without spaces and marks, in capitals."""
    return F.regexp_replace(F.upper(code), "[^A-Z0-9]", "")


def suggest_postcode_corrections(spark: SparkSession, root: str) -> DataFrame:
    """For each client postcode that cannot be resolved, the one known postcode a character away.

    Two codes that differ in one character agree once that position is blotted out, so candidates
    are found by an equality join. ``suggested_postcode`` is null unless there is exactly one.
    """
    src = Sources(spark, root)
    invalid = build_locations_from(src).where(F.col("postcode") == R.INVALID).select(F.col("post_code_raw").alias("post_code"))
    typed = (
        pivot_client_attributes_from(src).join(invalid, "post_code", "left_semi")
        .groupBy(plain_postcode("post_code").alias("typed_postcode")).agg(F.count(F.lit(1)).alias("clients"))
    )
    known = src.table("postcode_gazetteer").select("postcode", "admin_district", plain_postcode("postcode").alias("_plain"))
    typed = typed.where("typed_postcode <> ''").join(known.select(F.col("_plain").alias("typed_postcode")), "typed_postcode", "left_anti")
    # Text longer than any known postcode has no candidates and needs no keys.
    longest = known.agg(F.max(F.length("_plain"))).scalar()
    keys = typed.where(F.length("typed_postcode") <= longest).select("typed_postcode", F.explode(_masked(F.col("typed_postcode"))).alias("_key"))
    near = known.where("admin_district IS NOT NULL AND _plain <> ''").select("postcode", F.explode(_masked(F.col("_plain"))).alias("_key"))
    found = keys.join(near, "_key").groupBy("typed_postcode").agg(
        F.count_distinct("postcode").alias("candidates"), F.min("postcode").alias("_first")
    )
    return typed.join(found, "typed_postcode", "left").select(
        "typed_postcode", "clients", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("_first")).alias("suggested_postcode"),
    )


# One row per cached final postcode with its smallest values, in SQL (DuckDB).
LOAD_POSTCODE_CACHE_SQL = """
SELECT final_postcode, min(local_authority) AS local_authority, min(region) AS region, min(ward) AS ward
FROM postcode_cache GROUP BY final_postcode
"""
