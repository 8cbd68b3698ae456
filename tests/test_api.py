"""REST page envelopes and the paged data source, on envelopes made up for the test."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from strata.sources import api

# Made-up envelopes: absent keys, an extra links array, an empty page and a repeated item.
PAGES = [
    {"count": 2, "hasMore": True, "offset": 0,
     "items": [{"id": "1", "memo": "a", "links": [{"rel": "self", "href": "/r/1"}]}, {"id": "2"}]},
    {"count": 2, "hasMore": True, "offset": 2, "items": [{"id": "2"}, {"memo": "only memo", "other": "x"}]},
    {"count": 1, "hasMore": False, "offset": 4, "items": [{"id": "5", "memo": ""}]},
]
WANT = Counter([("1", "a"), ("2", None), ("2", None), (None, "only memo"), ("5", "")])


def test_parse_pages(spark):
    texts = [json.dumps(p) for p in PAGES] + [json.dumps({"count": 0, "hasMore": False, "offset": 5, "items": []})]
    pages = spark.createDataFrame([(t,) for t in texts], "value string")
    got = api.parse_pages(pages, ["id", "memo"])
    assert got.columns == ["id", "memo"]
    assert Counter(tuple(r) for r in got.collect()) == WANT


class MemoryTransport(api.Transport):
    """Serves ``PAGES`` two items per page; refuses tokens not issued by itself."""

    def __init__(self, argument: str = ""):
        self.issued = 0

    def token(self) -> str:
        self.issued += 1
        return f"ok-{self.issued}"

    def _check(self, token):
        if not str(token).startswith("ok-"):
            raise api.Unauthorized(token)

    def count(self, query, token):
        self._check(token)
        return 5

    def page(self, query, offset, limit, token):
        self._check(token)
        return PAGES[offset // limit]


@pytest.mark.parametrize("per_partition", [1, 2, 5])
def test_paged_source_reads_every_page_once(spark, per_partition):
    got = api.read_paged(spark, "SELECT id, memo FROM t", ["id", "memo"], f"{__name__}:MemoryTransport", "",
                         page_size=2, pages_per_partition=per_partition, token="expired")
    assert Counter(tuple(r) for r in got.collect()) == WANT
    assert got.rdd.getNumPartitions() == len(range(0, 3, per_partition))


class Refusing(api.Transport):
    def token(self):
        return "still-bad"

    def page(self, query, offset, limit, token):
        raise api.Unauthorized(token)


def test_token_renewal_is_bounded():
    calls = []
    with pytest.raises(api.Unauthorized):
        api.with_renewal(lambda t: calls.append(t) or Refusing().page("q", 0, 1, t), Refusing(), "bad", renewals=2)
    assert calls == ["bad", "still-bad", "still-bad"]
