import math
import os

from carelens.sources.files import numbered_lines

TITLES = ("DRG Code,Medical Definition,Total Discharges,Provider Name,Provider State,"
          "Hospital Referral Region,Medical Classification,Average Covered Charges,Average Total Payments,"
          "Reimbursement Rate,Average Stay Days")


def test_many_tasks_read_one_large_file(spark, scratch_dir):
    # Made-up lines of very different lengths, some longer than a task's share of the file.
    texts = {"one large.csv": [f"{i}," + "é" * (i * 7919 % 90) + "x" * (9_000 if i % 400 == 7 else 0) for i in range(3_000)],
             "small.TXT": ["", "a", "", "b"]}
    for name, lines in texts.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 50
        got = numbered_lines(spark, scratch_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    files = {}
    for r in sorted(got):
        files.setdefault(r.upload_id, []).append((r.line_no, r.line))
    assert sorted(files.values(), key=len) == sorted((list(enumerate(lines, 1)) for lines in texts.values()), key=len)
