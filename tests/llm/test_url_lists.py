"""List entries as of the fetch time, against a plain replay of the changes."""

from __future__ import annotations

import random

from cohortstack.llm.url_lists import active_lists


def test_lists_match_a_replay_of_the_changes(spark):
    rng = random.Random(1)
    domains = ["b.example", "a.b.example", "example", "c.test", "c.test/x", "c.test/x/y/", "b.example/news"]
    changes = [(rng.choice(["bad", "ads"]), rng.choice(domains), rng.choice(["add", "remove"]), rng.randint(0, 40)) for _ in range(120)]
    changes += changes[:20] + [(None, "c.test", "add", 0), ("bad", None, "add", 0), ("bad", "c.test", "add", None)]
    urls = ["http://a.b.example/news/1?q", "https://www.B.example:80/newsroom", "//c.test/x/y", "http://u@c.test/X", "http://c.test", "http://notc.test/x", "c.test", "", None]
    captures = [(rng.choice(urls), rng.choice([*range(45), None]), i, "old") for i in range(400)]
    captures += captures[:30]
    rows = active_lists(
        spark.createDataFrame(captures, "url string, fetched_at int, domain int, lists string"),
        spark.createDataFrame(changes, "list string, entry string, action string, changed_at int"),
    ).collect()
    places = {
        urls[0]: ("a.b.example", "news/1/"), urls[1]: ("b.example", "newsroom/"), urls[2]: ("c.test", "x/y/"),
        urls[3]: ("c.test", "x/"), urls[4]: ("c.test", "/"), urls[5]: ("notc.test", "x/"),
    }

    def plain(url, at):
        if url not in places or at is None:
            return []
        host, path = places[url]
        found = set()
        for name in ("bad", "ads"):
            for entry in domains:
                domain, _, start = entry.strip("/").partition("/")
                own = [c for c in changes if c[:2] == (name, entry) and c[3] is not None and c[3] <= at]
                last = max((c[3] for c in own), default=None)
                on = own and all(c[2] == "add" for c in own if c[3] == last)
                if on and ("." + host).endswith("." + domain) and (not start or path.startswith(start + "/")):
                    found.add(name)
        return sorted(found)

    assert len(rows) == len(captures)
    assert all(row["lists"] == plain(row.url, row.fetched_at) for row in rows)
    assert sorted(row.domain for row in rows) == sorted(c[2] for c in captures)
