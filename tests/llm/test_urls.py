"""Tests for URL classification. All URLs and rules are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tallydock.llm import queries, urls
from tallydock.sources.inline import create_inline_df
from tallydock.statements import load_job_sql
from tests.llm.corpora import collect_by_id, with_clashing_columns
from tests.support import assert_matches_sql, get_physical_plan, rows

PAGES_DDL = "page_id long, url string"
RULES_DDL = "verdict string, host string, path string"


def test_sample_pages_match_sql_without_python_udfs(spark, data_dir):
    verdicts = queries.url_verdicts(spark, data_dir)
    actual = assert_matches_sql(verdicts, load_job_sql(queries.url_verdicts), data_dir)
    assert {row[-1] for row in actual} == {"allow", "block"}
    assert not re.search("Python|Pandas|Arrow|NestedLoop", get_physical_plan(verdicts))


def test_edge_case_urls_get_expected_verdicts(spark, tmp_path):
    long_host = "a." * 50_000 + "com"
    long_path = "/de/" + "b" * 100_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://WWW.Example.ORG/es/1?q=/en/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/19#top": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
        "http://Ä.com/de": ("Ä.com", "/de", None, "allow"),
        f"x://{long_host}{long_path}": (long_host, long_path, "com/de/", "block"),
    }
    with_clashing_columns(
        create_inline_df(spark, enumerate(cases), PAGES_DDL)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    actual = assert_matches_sql(
        queries.url_verdicts(spark, str(tmp_path)),
        load_job_sql(queries.url_verdicts),
        tmp_path,
    )
    assert [row[1:] for row in sorted(actual)] == list(cases.values())


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_hash_prefix_collisions_cause_no_false_matches(
    spark, monkeypatch, no_automatic_broadcast, broadcast_bytes
):
    monkeypatch.setattr(urls, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)

    def generate_address():
        labels = rng.choices("abc", k=rng.randint(1, 4))
        path = rng.choices("xy/", k=5)
        return ".".join(labels), "/" + "".join(path[: rng.randint(1, 5)])

    rules = [(rng.choice(urls.VERDICTS), *generate_address()) for _ in range(200)]
    pages = [generate_address() for _ in range(300)]
    pages_df = create_inline_df(
        spark, enumerate(f"http://{host}{path}" for host, path in pages), PAGES_DDL
    )
    verdicts = urls.classify_urls(
        pages_df,
        create_inline_df(spark, rules, RULES_DDL),
        default="block",
        prefix_bytes=1,
    )
    actual = collect_by_id(verdicts)
    for page_id, (host, path) in enumerate(pages):
        matching_rules = [
            (len(h + p), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert (actual[page_id].verdict, actual[page_id].rule) == max(
            matching_rules, default=(0, "block", None)
        )[1:]
    assert ("BroadcastHashJoin" in get_physical_plan(verdicts)) == bool(broadcast_bytes)


def test_handles_ties_nulls_and_duplicate_rows(spark):
    rules = [
        ("allow", "A.test", None),
        ("block", "a.test", ""),
        ("block", None, "/"),
        (None, "b.test", "/"),
    ] * 2
    records = [
        (None, None),
        (None, "junk"),
        (1, "http://a.test"),
        (1, "http://a.test"),
        (1, "http://b.test/"),
    ]
    pages_df = create_inline_df(spark, records, PAGES_DDL)
    actual = rows(
        urls.classify_urls(pages_df, create_inline_df(spark, rules, RULES_DDL)).orderBy(
            "host"
        )
    )
    assert actual == [
        *[(None, "", "", None, "allow")] * 2,
        *[(1, "a.test", "", "a.test", "block")] * 2,
        (1, "b.test", "/", None, "allow"),
    ]


def test_duplicate_rows_and_ids_match_sql(spark, tmp_path):
    records = [
        (1, "http://example.org/es/1"),
        (1, "http://a.com/fr/"),
        (None, None),
        (None, "junk"),
    ] * 2
    create_inline_df(spark, records, PAGES_DDL).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = assert_matches_sql(
        queries.url_verdicts(spark, str(tmp_path)),
        load_job_sql(queries.url_verdicts),
        tmp_path,
    )
    assert len(actual) == len(records)


def test_empty_tables_and_unknown_verdicts(spark):
    pages_df = create_inline_df(spark, [(1, "http://a.test/")], PAGES_DDL)
    empty_rules_df = create_inline_df(spark, [], RULES_DDL)
    assert rows(urls.classify_urls(pages_df, empty_rules_df)) == [
        (1, "a.test", "/", None, "allow")
    ]
    assert rows(urls.classify_urls(pages_df.limit(0), empty_rules_df)) == []
    with pytest.raises(ValueError, match="verdict"):
        urls.classify_urls(
            pages_df, create_inline_df(spark, [("deny", "test", "/")], RULES_DDL)
        )
