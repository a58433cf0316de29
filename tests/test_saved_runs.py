"""Resuming saved mining runs: the new level is readable and carries the run on."""

import glob

from basketry.plans.saved_runs import resume_runs


def test_each_level_of_a_resumed_run_is_one_file(spark, scratch):
    # Made-up level files of three runs.
    lines = [(f"runs/{run}/1/2_frequent_itemsets/part-r-00000", n, f"{n}\t20") for run in "abc" for n in range(1, 9)]
    lines += [(f"runs/{run}/2/1_input/part-r-00000", n, f"{n},{n + 1},{n + 2}\t20") for run in "abc" for n in range(1, 7)]
    table = spark.createDataFrame(lines, "path string, line_no long, line string").repartition(8)
    found = resume_runs(table, f"{scratch}/out")
    assert found.count() == 3 * 13
    written = glob.glob(f"{scratch}/out/runs/run_id=*/k=2/kind=2_frequent_itemsets/part-*")
    assert len(written) == 3
    assert sum(len(open(f).readlines()) for f in written) == 3 * 13
