"""Queries about record keys type and store the columns they need, not whole records."""

from release_audit.plans import jobs


def test_key_estimates_store_nothing(spark, tiny_dir, monkeypatch):
    def stored(self):
        raise AssertionError("whole records are stored")

    monkeypatch.setattr(jobs.ReleaseSet, "keyed", property(stored))
    rows = jobs.approx_distinct_keys(spark, tiny_dir).collect()
    assert len(rows) == 4 and all(r.estimate > 0 for r in rows)


def test_matching_stores_keys_and_carried_columns(spark, tiny_dir, monkeypatch):
    stored, stage = [], jobs.stage
    monkeypatch.setattr(jobs, "stage", lambda df, path: stored.append(df.columns) or stage(df, path))
    matching = jobs.matching_for(jobs.deliveries(spark, tiny_dir), "loans", ["loan_status"])
    assert stored == [["release", "row_id", "snapshot_key", "loan_status"]]
    assert matching.columns == ["match_class", "previous_row_id", "current_row_id", "p_loan_status", "c_loan_status"]
