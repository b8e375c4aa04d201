"""Erased users, anonymous receipts and the history of receipts."""

import pytest

from tests.conftest import assert_rows_match, duck_rows
from tillroll.operators import merge, privacy
from tillroll.plans import mining, products
from tillroll.plans.erasure import erase_from_tables, erasure_counts
from tillroll.plans.releases import current_release
from tillroll.sources.tables import read_table, table_path


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_anonymous_receipts_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    found = products.publish_anonymous_receipts_job(spark, tables_dir).collect()
    assert {r.level for r in found} > {3, 4}
    assert_rows_match(found, duck_rows(tables_dir, privacy.ANONYMOUS_RECEIPTS_SQL), ordered=False)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_version_history_matches_sql_and_holds_one_version_at_a_time(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    history = mining.receipt_version_history_job(spark, tables_dir)
    assert_rows_match(history.collect(), duck_rows(tables_dir, merge.RECEIPT_VERSION_HISTORY_SQL), ordered=False)
    newest = history.where("valid_until is null").drop("valid_until")
    assert_rows_match(newest.collect(), mining.upsert_receipts_job(spark, tables_dir).collect(), ordered=False)


def test_erasure_finds_users_in_every_table(spark, odd_dir, scratch):
    tables = {name: table_path(odd_dir, name) for name in privacy.OWNERS}
    users = privacy.named_users(read_table(spark, odd_dir, "receipts"), read_table(spark, odd_dir, "receipt_lines")).where("user_id like '%0'")
    erased = erase_from_tables(spark, scratch, tables, users)
    assert current_release(spark, scratch) == erased
    counts = erasure_counts(spark, tables, erased).collect()
    assert len(counts) == 5 and all(r.n_removed > 0 and r.n_before == r.n_removed + r.n_left for r in counts)
    left = {name: erased.read(spark, name) for name in tables}
    assert privacy.named_users(left["receipts"], left["receipt_lines"]).where("lower(user_id) like '%0'").isEmpty()
    assert left["receipt_lines"].where("line_no = 1").count() == read_table(spark, odd_dir, "receipt_lines").where("line_no = 1").count()
    again = erase_from_tables(spark, scratch, erased.tables, users)
    assert all(r.n_removed == 0 for r in erasure_counts(spark, erased.tables, again).collect())
