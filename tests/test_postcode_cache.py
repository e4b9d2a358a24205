"""Postcode cache refresh: existing rows stay, only resolvable misses are
added (once each), and refreshing the refreshed cache adds nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from starmart.operators import postcode
from starmart.sources import releases
from starmart.sources.tables import Sources


def test_refresh_adds_misses_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    src = Sources(spark, root)
    cache, gazetteer = src.table("postcode_cache"), src.table("postcode_gazetteer")
    out = os.path.join(tempfile.mkdtemp(prefix="starmart-cache-"), "cache")
    merged = postcode.refresh_postcode_cache(spark, root, out)
    assert merged.exceptAll(cache).count() == merged.count() - cache.count()
    assert cache.exceptAll(merged).count() == 0
    added = merged.exceptAll(cache)
    assert added.select("final_postcode").distinct().count() == added.count()
    assert added.filter(F.col("local_authority").isNull()).count() == 0
    codes = postcode.validate_postcodes(spark, root)
    again = postcode.merged_cache(codes, releases.read(spark, releases.latest(spark, out)["postcode_cache"]), gazetteer)
    assert again.count() == merged.count()
