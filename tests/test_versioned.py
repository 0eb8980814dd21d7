"""Stored tables that are replaced version by version."""

from procura.sources import versioned


def test_latest_version_is_found_by_reading_the_log_once(spark, tmp_path):
    root, schema = str(tmp_path), spark.range(1).schema

    def ids(before=None):
        return [row.id for row in versioned.read_latest(spark, root, schema, before).collect()]

    assert ids() == []
    for version, number in ((1, 10), (2, 20), (1, 11)):  # version 1 is written again
        versioned.write_version(spark.range(number, number + 1), root, version)
    assert (ids(), ids(before=2), ids(before=1)) == ([20], [11], [])

    group = "read the latest version"
    spark.sparkContext.setJobGroup(group, group)
    try:
        versioned.read_latest(spark, root, schema)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) == 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
