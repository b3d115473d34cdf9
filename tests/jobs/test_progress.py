import pytest

from tests.helpers import write_lines
from threshery.plans.progress import JobProgress, fingerprint_input
from threshery.runtime.files import write_text


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "progress.json")


def test_completed_stage_is_skipped_on_rerun(spark, path):
    JobProgress(spark, path, "same").run("load", lambda: {"rows": 1})
    assert JobProgress(spark, path, "same").run("load", lambda: {"rows": 2}) == {
        "rows": 1
    }


def test_changed_input_invalidates_saved_progress(spark, path):
    JobProgress(spark, path, "first").run("load", lambda: {"rows": 1})
    JobProgress(spark, path, "second")
    assert JobProgress(spark, path, "first").run("load", lambda: {"rows": 2}) == {
        "rows": 2
    }


def test_truncated_progress_file_is_ignored(spark, path):
    write_text(spark, path, '{"input": "same", "sta')
    assert JobProgress(spark, path, "same").run("load", lambda: {"rows": 2}) == {
        "rows": 2
    }


def test_fingerprint_changes_when_file_is_added(spark, tmp_path):
    write_lines(tmp_path / "a.csv", ["a"])
    before = fingerprint_input(spark, str(tmp_path))
    assert fingerprint_input(spark, str(tmp_path)) == before
    write_lines(tmp_path / "b.csv", ["b"])
    assert fingerprint_input(spark, str(tmp_path)) != before
