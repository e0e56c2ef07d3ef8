"""Check that the constraint gate shuffles only rows that are invalid or have duplicate keys."""

from storefront.plans import gate
from storefront.schema import USERS
from tests.tables import assert_same_rows, write_tables


def test_valid_rows_with_unique_keys_skip_deduplication(
    spark, tmp_path, out, rows_given_to
):
    ranked_counts = rows_given_to(gate, "accepted_rows")
    joined_counts = rows_given_to(gate, "rejected_rows")
    invalid_rows = [
        {"user_id": "0001"},
        {"user_id": "0002", "channel": None},
        {"channel": "x" * 31},
    ]
    data_dir = write_tables(tmp_path / "shop", {USERS: [{}] * 50 + invalid_rows})
    assert_same_rows(
        gate.run_constraint_gate(spark, data_dir, out).drop("table_name"),
        [("accepted", 50), ("duplicate", 1), ("missing", 1), ("too_long", 1)],
    )
    assert sum(ranked_counts) == sum(joined_counts) == 5
