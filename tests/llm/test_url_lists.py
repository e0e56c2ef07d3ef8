"""Tests for URL parsing and blocklist filtering. All hosts and lists are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from storefront.llm import url_lists, urls
from storefront.operators import skew
from tests.llm.corpora import create_df, with_conflicting_columns
from tests.tables import assert_same_rows, parse_timestamp, rows

CAPTURES_SCHEMA = "url string, fetched_at int"
CHANGES_SCHEMA = (
    "list_name string, pattern string, action string, effective_at int, expires_at int"
)


def reference_is_blocked(url: str, fetched_at: int, changes: list[tuple]) -> bool:
    """Replay the change log up to the fetch time and return whether any list blocks the URL."""
    host, *path = url.removeprefix("https://").split("/")
    entries = {}
    for name, pattern, action, effective_at, expires_at in sorted(
        changes, key=lambda change: change[3]
    ):
        if effective_at <= fetched_at:
            entries[name, pattern] = (
                action if expires_at is None or fetched_at < expires_at else "remove"
            )
    best_matches = {}
    for (name, pattern), action in entries.items():
        domain, *prefix = pattern.split("/")
        is_match = f".{host}".endswith(f".{domain}") and path[: len(prefix)] == prefix
        if is_match and action != "remove":
            best_matches[name] = max(
                best_matches.get(name, ()), (len(domain), len(prefix), action)
            )
    return any(action == "block" for *_, action in best_matches.values())


@pytest.mark.parametrize("max_broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_blocked_flags_match_change_log_replay(
    spark, as_if_large, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rng = Random(8)

    def generate_host_path() -> str:
        host = rng.choice(
            ["a.test"] * 3 + ["www.a.test", "x.www.a.test", "ba.test", "c.test"]
        )
        return host + rng.choice(["", "", "/p", "/p/q", "/pq"])

    changes = [
        (
            rng.choice("xy"),
            generate_host_path(),
            rng.choice(url_lists.ACTIONS),
            effective_at,
            expires_at,
        )
        for effective_at in rng.sample(range(200), 90)
        for expires_at in [rng.choice([None, effective_at + rng.randrange(30)])]
    ]
    captures = [
        (f"https://{generate_host_path()}", rng.randrange(-5, 205)) for _ in range(1500)
    ]
    expected = [
        (*capture, reference_is_blocked(*capture, changes)) for capture in captures
    ]
    assert 200 < sum(blocked for *_, blocked in expected) < 1300
    changes_df = create_df(spark, CHANGES_SCHEMA, changes)
    result_df = url_lists.flag_blocked_captures(
        create_df(spark, CAPTURES_SCHEMA, captures), changes_df
    )
    assert_same_rows(rows(result_df, "url", "fetched_at", "blocked"), expected)


@pytest.mark.parametrize("url", ["http://a.test/", None])
def test_skewed_capture_key_is_split_across_partitions(
    spark, as_if_large, monkeypatch, url
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    capture = {"url": lit(url).cast("string"), "fetched_at": lit(5)}
    captures = spark.range(60_000, numPartitions=32).withColumns(capture)
    changes = create_df(spark, CHANGES_SCHEMA, [("x", "a.test", "block", 1)])
    flagged_df = url_lists.flag_blocked_captures(captures, changes)
    correct_count = count_if(col("blocked") == (url is not None))
    partition_sizes = [
        size
        for _, size in rows(flagged_df.groupBy(spark_partition_id()).agg(correct_count))
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 30_000


def test_builds_validity_intervals_from_change_log(spark):
    changes = [
        ("x", "A.test", "block", parse_timestamp("2024-01-01")),
        ("x", "a.test/", "block", parse_timestamp("2024-01-01")),
        ("x", "a.test", "allow", parse_timestamp("2024-01-01")),
        ("x", "a.test", "remove", parse_timestamp("2024-02-01")),
        ("x", "a.test", "allow", parse_timestamp("2024-03-01")),
        (None, "b.test/p", "block", parse_timestamp("2024-01-01")),
        ("x", None, "block", parse_timestamp("2024-01-01")),
        ("x", "a.test", "ban", parse_timestamp("2024-01-15")),
        ("x", "a.test", None, parse_timestamp("2024-01-15")),
        ("x", "a.test", "block", None),
    ]
    schema = (
        "list_name string, pattern string, action string, effective_at timestamp_ntz"
    )
    assert_same_rows(
        url_lists.build_validity_intervals(
            with_conflicting_columns(create_df(spark, schema, changes))
        ),
        [
            (
                "x",
                "a.test",
                [],
                "block",
                parse_timestamp("2024-01-01"),
                parse_timestamp("2024-02-01"),
            ),
            ("x", "a.test", [], "allow", parse_timestamp("2024-03-01"), None),
            ("", "b.test", ["p"], "block", parse_timestamp("2024-01-01"), None),
        ],
    )


def test_url_parsing_follows_browser_rules(spark):
    expected_by_url = {
        " HTTPS://me:a@b@WWW.A.test.:8080/x//Y/?q=/z#f ": ("www.a.test", ["x", "Y"]),
        "http://a.test\\@b.test/": ("a.test", ["@b.test"]),
        "a.test/x/%2e%2E/./b%61d+/../../../y": ("a.test", ["y"]),
        "//a.test/b%61d+/100%": ("a.test", ["bad+", "100%"]),
        "http://[::1]:80": ("[::1]", []),
        "not a url": (None, []),
        "http://": (None, []),
        "x" * 300: (None, []),
        None: (None, None),
    }
    pages = create_df(spark, "url string", zip(expected_by_url))
    assert rows(
        pages, urls.extract_host("url"), urls.extract_path_segments("url")
    ) == list(expected_by_url.values())
    hosts = create_df(spark, "host string", [("a.b.test",), ("10.0.0.1",), (None,)])
    assert rows(hosts.select(urls.extract_domain_suffixes(col("host")))) == [
        (["a.b.test", "b.test", "test"],),
        (["10.0.0.1"],),
        (None,),
    ]


def test_handles_edge_case_rows(spark):
    allowed = [(None, 5), ("", 5), ("a.test", None), ("a.test", 0), ("a.test", 9)]
    blocked = [("a.test", 1), ("a.test", 1), ("http://a.test" + "/deep" * 20_000, 8)]
    captures = with_conflicting_columns(
        create_df(spark, CAPTURES_SCHEMA, allowed + blocked)
    )
    captures = captures.withColumn("action", lit("own"))
    changes = create_df(
        spark, CHANGES_SCHEMA, [(name, "a.test", "block", 1, 9) for name in "yx"]
    )
    assert_same_rows(url_lists.drop_blocked(captures, changes), rows(captures)[:5])
    blocked_df = url_lists.flag_blocked_captures(captures, changes).where("blocked")
    actual = rows(blocked_df, "list_name", "action", "valid_to", "host")
    assert actual == [("x", "block", 9, "own host")] * 3


def test_handles_empty_inputs(spark):
    captures = create_df(spark, CAPTURES_SCHEMA, [("a.test", 1)])
    changes = create_df(spark, CHANGES_SCHEMA, [])
    assert rows(url_lists.drop_blocked(captures, changes)) == [("a.test", 1)]
    assert rows(url_lists.flag_blocked_captures(captures.limit(0), changes)) == []
