import os

from carelens.models.indicators import fit_indicators, load_indicators

SCHEMA = "row long, shop string, town string, discharges long, charges double, payments double, rate double"


def _row(i, shop, town):
    return i, shop, town, i, 10.0 * i, 5.0 * i, 0.5


def test_positions_match_a_plain_list_of_values(spark, scratch_dir):
    # Made-up rows: many values, one that a third of the rows share, missing and odd ones.
    shops = [None if i % 11 == 0 else "hot" if i % 3 == 0 else f"shop {i % 97}" for i in range(600)]
    towns = [None, "", "é", "Z", "a", " a"]
    rows = [_row(i, shop, towns[i % 6]) for i, shop in enumerate(shops)]
    fitted = fit_indicators(spark.createDataFrame(rows, SCHEMA), ["shop", "town"], values_per_task=7)
    fitted.save(spark, os.path.join(scratch_dir, "saved"))
    saved = load_indicators(spark, os.path.join(scratch_dir, "saved"))

    names = []
    for column in (1, 2):
        values = sorted({r[column] for r in rows if r[column] is not None}, key=lambda v: v.encode())
        names += [(column, v) for v in values[1:]]
    assert saved.n_indicators == len(names)
    new = [_row(1000, "never seen", "Z"), _row(1001, None, None), _row(1002, "hot", "")]
    got = saved.transform(spark.createDataFrame(rows + new, SCHEMA)).select("row", "active", "z_charges").collect()
    assert len(got) == len(rows + new)
    active = {r.row: r.active for r in got}
    for r in rows + new:
        assert active[r[0]] == [names.index((c, r[c])) for c in (1, 2) if (c, r[c]) in names]


def test_no_rows_and_no_values(spark):
    # Made-up rows without a single category value.
    rows = spark.createDataFrame([_row(1, None, None), _row(2, None, None)], SCHEMA)
    assert [r.active for r in fit_indicators(rows, ["shop", "town"]).transform(rows).collect()] == [[], []]
    assert fit_indicators(rows.limit(0), ["shop", "town"]).transform(rows.limit(0)).collect() == []
