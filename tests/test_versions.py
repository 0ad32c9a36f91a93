"""Version folders of the current-orders table."""

from tidewater.plans.orders import latest_version, next_version


def test_versions_go_by_number_and_skip_incomplete_ones(spark, tmp_path):
    table = str(tmp_path)
    assert latest_version(spark, table) is None and next_version(spark, table).endswith("v00001")
    for name in ("v99999", "v100000"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "_SUCCESS").touch()
    (tmp_path / "v100001").mkdir()  # left by a stopped merge
    assert latest_version(spark, table).endswith("v100000")
    assert next_version(spark, table).endswith("v100002")
