"""Package holdings, damaged service names, feature strength and CSV deliveries on small rows made up for the tests."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mobilytics import jobs
from mobilytics.operators import features, holdings, services, strength
from mobilytics.sources.drops import read_csv_dimension
from mobilytics.sources.tables import write_csv

REG = "period string, sub_id_hashed string, code string, reg_datetime string, charge_price string, reg_code string"
CANCEL = "period string, sub_id_hashed string, code string, cancel_datetime string, cancel_code string, is_auto string"


def written(day: date) -> str:
    return day.strftime("%d-%b-%y").upper()


def test_cancellations_end_the_latest_holding(spark):
    chance = random.Random(4)
    days = [date(2022, 11, 1) + timedelta(d) for d in range(30)]
    registered = [(chance.choice("STU"), chance.choice("AB"), chance.choice(days)) for _ in range(60)]
    cancelled = [(chance.choice("STU"), chance.choice("ABC"), chance.choice(days)) for _ in range(40)]
    ends, unmatched = {}, Counter()
    for sub, code, day in set(cancelled):
        starts = [d for s, c, d in registered if (s, c) == (sub, code) and d <= day]
        if starts:
            ends[sub, code, max(starts)] = min(day, ends.get((sub, code, max(starts)), day))
        else:
            unmatched[code] += 1
    expected = {}
    for code in "ABC":
        lasted = sorted((end - start).days for (_, c, start), end in ends.items() if c == code)
        held = len({r for r in registered if r[1] == code})
        expected[code] = (held, len(lasted), unmatched[code], sum(lasted) / len(lasted) if lasted else None, lasted[(len(lasted) - 1) // 2] if lasted else None)
    reg = spark.createDataFrame([("T112022", s, c, written(d), "0", "APP") for s, c, d in registered] + [("T112022", None, "A", written(days[0]), "0", "APP")], REG)
    cancel = spark.createDataFrame([("T112022", s, c, written(d), "", "Y") for s, c, d in cancelled] + [("T112022", "S", "A", "31-NOV-22", "", "Y")], CANCEL)
    found = {r.code: tuple(r)[1:] for r in holdings.package_lifetimes(reg, cancel).collect()}
    assert found.keys() == expected.keys()
    assert all(found[c] == pytest.approx(expected[c]) for c in expected)


@pytest.mark.parametrize("block", [holdings.BASKET_BLOCK, 3])
def test_pairs_within_baskets_of_any_size(spark, block):
    chance = random.Random(5)
    baskets = {f"S{i}": {f"P{chance.randrange(40)}" for _ in range(chance.randrange(1, 6))} for i in range(50)} | {"dealer": {f"P{i}" for i in range(40)}}
    rows = [("T112022", s, c, "x", "0", "APP") for s, codes in baskets.items() for c in codes] * 2 + [("T112022", None, "P1", "x", "0", "APP"), ("T112022", "S1", None, "x", "0", "APP")]
    both = Counter(pair for codes in baskets.values() for pair in combinations(sorted(codes), 2))
    single = Counter(c for codes in baskets.values() for c in codes)
    found = holdings.package_cross_sell(spark.createDataFrame(rows, REG), block).collect()
    assert len(found) == len(both)
    for r in found:
        a, b = r.package_a, r.package_b
        assert (r.holders_both, r.holders_a, r.holders_b) == (both[a, b], single[a], single[b])
        assert r.lift == pytest.approx(both[a, b] * len(baskets) / (single[a] * single[b]))


def test_codes_of_a_catalog_stay_text(spark, tmp_path):
    catalog = spark.createDataFrame([("007", 5, "a\nb"), ("7", 6, ""), ("012", 7, None)], "package_code string, list_price int, package_name string")
    write_csv(catalog, f"{tmp_path}/catalog")
    read = read_csv_dimension(spark, f"{tmp_path}/catalog", text_columns=("package_code",))
    assert dict(read.dtypes) == {"package_code": "string", "list_price": "int", "package_name": "string"}
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, catalog.collect()))
    reg = spark.createDataFrame([("T112022", "S", code, "x", charge, "APP") for code, charge in [("007", "5"), ("007", "0"), ("007", "9.9"), ("7", "5"), ("7", "N/A"), ("8", "1")]], REG)
    found = {r.package_code: tuple(r)[2:] for r in holdings.package_price_check(reg, read).collect()}
    assert found == {"007": (3, 1, 0, 1, 1, 0, -1), "7": (2, 0, 1, 0, 0, 1, -1)}


def test_damaged_names_find_the_only_whole_name_that_fits(spark):
    names = {
        "gọi nội mạng": None, "gọi nội mạnh": None, "quốc tế": None, "100%_!a": None,
        "g?i n?i m?ng": "gọi nội mạng", "g�i n?i mạnh": "gọi nội mạnh", "qu?c t?": "quốc tế", "100?_!?": "100%_!a",
        "g?i n?i m?n?": "g?i n?i m?n?", "qu?c t??": "qu?c t??", "???????": "???????", "?": "?",  # two fit, none is as long, two fit, none
    }
    norms = spark.createDataFrame([(n,) for n in [*names, None]], "norm string")
    found = {r.norm: r.service for r in services.restored_names(norms).collect()}
    assert found == {norm: service for norm, service in names.items() if service and service != norm}


def test_strength_equals_a_count_over_all_pairs(spark):
    chance = random.Random(6)
    rows = [(f"S{i}", *(chance.choice([None, 0.0, 1.0, -2.5, 7.0]) for _ in range(3)), chance.choice([None, 3.0, 60.0]), 4.0) for i in range(40)]
    profile = spark.createDataFrame(rows, "sub_id string, a double, b double, c double, last_active double, same double")
    gone = {f"S{i}" for i in range(0, 40, 3)}
    found = {r.feature: r for r in strength.feature_strength(profile, spark.createDataFrame([(s,) for s in [*gone, "S0", "unknown"]], "sub_id string")).collect()}
    assert found.keys() == set(profile.columns[1:])
    for place, name in enumerate(profile.columns[1:], 1):
        value = {r[0]: r[place] if r[place] is not None else 60 if name == "last_active" else 0 for r in rows}
        yes, no = [v for s, v in value.items() if s in gone], [v for s, v in value.items() if s not in gone]
        assert found[name].auc == pytest.approx(sum((x > y) + (x == y) / 2 for x in yes for y in no) / (len(yes) * len(no)))
        assert (found[name].mean_cancelled, found[name].mean_other) == pytest.approx((sum(yes) / len(yes), sum(no) / len(no)))
    nobody = strength.feature_strength(profile, spark.createDataFrame([], "sub_id string")).collect()
    assert len(nobody) == 5 and all(r.auc is None and r.mean_cancelled is None and r.mean_other is not None for r in nobody)


def test_csv_drops_keep_every_text(spark, tmp_path):
    texts = ["a\nb", 'say "hi"', "", None, " x ", "a,b", "Gọi", "\r\n"]
    rows = {"T112022": [(f"S{i}", "2022-11-05", t, "1") for i, t in enumerate(texts)], "T012023": [(f"S{i}", "05-Jan-23", t, None) for i, t in enumerate(texts)]}
    paths = []
    for period, key, order in (("T112022", "sub_id_hashed", 1), ("T012023", "id_hashed", -1)):
        drop = spark.createDataFrame([(period, *r) for r in rows[period]], f"period string, {key} string, issue_date string, doanhthu string, data string")
        paths.append(f"{tmp_path}/{period}")
        write_csv(drop.select(*drop.columns[::order]), paths[-1])
    days = {"T112022": date(2022, 11, 5), "T012023": date(2023, 1, 5)}
    expected = {("data_drops", p, s, days[p], (amount, volume)) for p, found in rows.items() for s, _, amount, volume in found}
    for deliveries in (paths, paths[1:]):  # the second without the usual key
        found = jobs.consolidate_csv_drops(spark, str(tmp_path), {"data": deliveries}).collect()
        assert {(*r[:4], tuple(r.other_values)) for r in found} == {r for r in expected if deliveries == paths or r[1] == "T012023"}


def test_pruned_profile_is_sorted_and_lacks_the_listed_features(spark, data_dir, monkeypatch):
    written_to = []
    monkeypatch.setattr(jobs, "write_table", lambda df, path, write=jobs.write_table, **how: (written_to.append(path), write(df, path, **how)))
    folder = f"{data_dir}/sf0.001"
    found = {r.feature for r in jobs.pruned_profile(spark, folder, [("vas", "0.0"), ("vas", "0 0"), ("item", "none such")]).select("feature").distinct().collect()}
    everything = set(features.profile_columns(jobs._profile(spark, folder)))
    assert everything - found == {"call_vas_00"}
    stored = spark.read.parquet(written_to[-1]).select("sub_id", F.input_file_name().alias("file")).collect()
    files = {}
    for r in stored:
        files.setdefault(r.file, []).append(r.sub_id)
    assert all(ids == sorted(ids) for ids in files.values())
    ranges = sorted((ids[0], ids[-1]) for ids in files.values())
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
