"""Licence notices: the right licence or none, and equal to a plain search."""

import re
from itertools import combinations

import pytest

from starmart.llm import license_scan


def labels(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.labels for r in license_scan.scan(rows).orderBy("id").collect()]


def test_no_other_licence_is_named(spark):
    cases = {
        "Released under the BSD License": "",
        "Released under the Apache License": "apache",
        "Released under the MIT License": "mit",
        "Apache users: released under the MIT License.": "mit",
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "Licensed under CC BY-NC-SA 4.0": "cc-by",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "",
        "This work is licensed under a Creative Commons Attribution 4.0\nInternational License": "cc-by-4.0",
        "This work is licensed under the GNU General Public License, version 2": "gpl",
        "This work is licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        "The book was released in May, and under the old bridge lay the one license that MIT students had lost.": "",
    }
    assert dict(zip(cases, labels(spark, *cases))) == cases


def plain(text, templates):
    """Every stretch of every paragraph against every template."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower())
    telling, found = set(split(license_scan.TELLING)), set()
    for paragraph in re.split(r"\n[ \t]*\n", text):
        words = split(paragraph)
        for label, template in templates:
            want = split(template)
            for a, b in combinations(range(len(words) + 1), 2):
                part = set(words[a:b])
                if b - a <= len(want) * 5 // 4 and 100 * len(part & set(want)) >= 80 * len(set(want)) and part & telling == set(want) & telling:
                    found.add(label)
    return ",".join(sorted(found))


@pytest.mark.parametrize("seed", range(3))
def test_notices_match_plain_search(spark, seed):
    import random

    draw = random.Random(seed)
    templates = [("x", "one two three four MIT"), ("y", "two three five six seven eight"), ("z", "one two six 3 four")]
    texts = ["".join(draw.choice(["one", "two", "three", "four", "five", "six", "seven", "eight", "MIT", "3", "other"]) + draw.choice([" "] * 9 + ["\n", "\n\n"]) for _ in range(40)) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r.labels for r in license_scan.scan(rows, templates=templates).orderBy("id").collect()]
    assert got == [plain(t, templates) for t in texts]
    assert len(set(got)) > 3
