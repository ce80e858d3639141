"""Index selection by include and exclude rules."""

import re

import pytest

from fleetlens.operators.indexes import parse_index_rules, select_indexes
from fleetlens.plans import indexes
from tests.conftest import assert_frames_match


def test_selection_matches_reference_sql(spark, sf_dir, odd_dir, duck, duck_odd):
    assert_frames_match(indexes.select_indexes(spark, sf_dir), duck, indexes.SELECT_INDEXES_SQL)
    assert_frames_match(indexes.select_indexes(spark, odd_dir), duck_odd, indexes.SELECT_INDEXES_SQL)


def test_many_rules_equal_a_plain_match(spark):
    names = [("i", f"Db{d}", s, f"Tab_{t}", x) for d in range(4) for s in ("dbo", "Sales") for t in range(9) for x in ("PK_1", "ix.a", "a%b")]
    names += names[:5] + [("i", "Db1", "dbo", "heap", None)]
    rules = ", ".join([f"db{k % 5}.dbo.tab_{k}" for k in range(300)] + ["%.SALES.%_1%.pk%", "", "- %.%.tab_8.%", "-db3.%.%", "%2.%.%.a\\%b", "%b1.%.%3.%%"])
    found = select_indexes(spark.createDataFrame(names, "instance string, database_name string, schema_name string, object_name string, index_name string"),
                           parse_index_rules(rules)).collect()
    want = {}
    for name in {n for n in names if n[4] is not None}:
        fits = {True: [], False: []}
        for at, item in enumerate((i.strip() for i in rules.split(",")), 1):
            parts = (item.removeprefix("-").strip().split(".") + ["%"])[:4] if item else None
            if parts and all(re.fullmatch(".*".join(map(re.escape, p.split("%"))), n, re.I) for p, n in zip(parts, name[1:])):
                fits[item.startswith("-")].append(at)
        if fits[False] and not fits[True]:
            want[name] = min(fits[False])
    assert {tuple(r)[:5]: r.position for r in found} == want and len(found) == len(want) > 20


def test_all_indexes_and_a_malformed_rule(spark):
    assert parse_index_rules("ALL_INDEXES")[0].patterns == ("%",) * 4
    with pytest.raises(ValueError):
        parse_index_rules("just_a_name")
