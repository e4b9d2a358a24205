"""Controlled client fields and label suggestions, over small tables built here."""

from starmart.operators.vocabulary import nearest_labels, standardize


def test_values_of_controlled_fields(spark):
    labels = spark.createDataFrame([("Religion", "Muslim"), ("Religion", "Muslim"), ("Religion", "Sikh"), ("Housing Status", "Homeless")], "field string, label string")
    variants = spark.createDataFrame(
        [("Religion", " ISLAM", "Muslim"), ("Religion", "islam ", None), ("Religion", "n/a", None), ("Religion", "jedi", "Jediism"), ("Religion", "both", "Sikh"),
         ("Religion", "Both", "Muslim"), ("Housing Status", "none", "Homeless")], "field string, value string, label string")
    expected = {
        ("Religion", "Muslim"): "Muslim", ("Religion", " Sikh\t"): "Sikh", ("Religion", "muslim"): None,
        ("Religion", "Islam"): "Muslim", ("Religion", "N/A "): "Invalid entry", ("Religion", None): "Missing entry", ("Religion", " "): "Missing entry",
        ("Religion", "jedi"): None, ("Religion", "both"): None, ("Religion", "none"): None, ("Religion", "Homeless"): None,
        ("Housing Status", "None"): "Homeless", ("Unlisted", "x"): None,
    }
    values = spark.createDataFrame(list(expected), "field string, raw_value string")
    assert {(r.field, r.raw_value): r.clean_value for r in standardize(values, labels, variants).collect()} == expected


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_match_all_pairs(spark):
    labels = [("a", "Somali"), ("a", "Somalia"), ("a", "Romani"), ("a", "Oromo"), ("b", "Afghan"), ("b", "A"), ("b", "British Sign Language")]
    typed = ["somali", "Somale", " SOMALIA\u0007", "Romali", "oromoo", "afgan", "xafghanx", "", "b", "abc", "Brit1sh Sgn Language", "British language", "smali", "o" * 5000]
    values = [(c, t) for c in "ab" for t in typed]
    got = nearest_labels(spark.createDataFrame(values, "column_name string, raw_value string"), spark.createDataFrame(labels, "column_name string, label string")).collect()
    want = {}
    for column, value in values:
        plain = value.replace("\u0007", "").strip().lower()
        near = {label: edits(plain[:50], label.lower()) for c, label in labels if c == column}
        least = min(near.values())
        best = [label for label, n in near.items() if n == least]
        want[column, value] = (None, None) if least > 2 else (best[0] if len(best) == 1 else None, least)
    assert {(r.column_name, r.raw_value): (r.suggested_label, r.edits) for r in got} == want
    assert len(got) == len(values)
