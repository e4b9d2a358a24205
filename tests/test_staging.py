"""Staging equivalences: the one-projection stage equals the five steps in
order, and staging the join inputs equals staging the joined flat table."""

import os
from functools import reduce

from starmart.operators import hygiene, reshape
from starmart.sources.tables import Sources


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stage_equals_steps_and_staged_inputs(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    flat = reshape.build_interactions_from(Sources(spark, root))
    steps = [hygiene.coerce_types, hygiene.proper_case_staff, hygiene.trim_text,
             hygiene.strip_control_text, hygiene.replace_legacy]
    stepwise = reduce(lambda df, step: step(df), steps, flat)
    one_pass = hygiene.stage(flat)
    assert stepwise.schema == one_pass.schema
    assert same_rows(stepwise, one_pass)
    staged_inputs = reshape.build_interactions_from(Sources(spark, root), staged=True)
    assert staged_inputs.schema == one_pass.schema
    assert same_rows(staged_inputs, one_pass)


def test_dotted_capital_i_starts_one_word(spark):
    from starmart.functions.text import proper_case

    got = spark.createDataFrame([("İBRAHIM o'BRIEN",)], "name string").select(proper_case("name").alias("name")).first()
    assert got["name"] == "İbrahim O'Brien"
