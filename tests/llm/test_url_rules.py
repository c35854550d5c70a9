"""URL rules against a plain search through all of them, on made-up hosts."""

import itertools
import tracemalloc

from tidemark.llm import url_rules

RULES = [("net", "/", "block"), ("Example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("a.example.net", "/en/x", "block"), ("", "", "allow"), ("b.", "/", "block")]


def plain(host, path):
    """The longest rule whose host is the host or a parent of it and whose path starts the path."""
    fits = [(len(h) + len(p), h.lower() + p, v == "block") for h, p, v in RULES
            if path.startswith(p) and (host == h.lower() or host.endswith("." + h.lower()))]
    return max(fits)[1:] if fits else (None, False)


def test_rules_equal_a_plain_search(tmp_path):
    url_rules.write_rules(RULES, f"{tmp_path}/rules")
    rules = url_rules.Rules(f"{tmp_path}/rules")
    hosts = ["", ".", "net", "example.net", "a.example.net", "x.a.example.net", "badexample.net", "net.", "b.", "c.b.", "example.com", "www.org", "..net"]
    cases = list(itertools.product(hosts, ["", "/", "/en/", "/en/xy", "/fr/", "/de/1", "en/"]))
    found, block = rules.match(*map(list, zip(*cases)))
    assert list(zip(found, block)) == [plain(*case) for case in cases]


def test_a_host_of_very_many_labels_takes_little_memory(tmp_path):
    url_rules.write_rules(RULES, f"{tmp_path}/rules")
    rules, host = url_rules.Rules(f"{tmp_path}/rules"), "a." * 100_000 + "net"
    tracemalloc.start()
    assert rules.match([host], ["/"]) == (["net/"], [True])
    assert tracemalloc.get_traced_memory()[1] < 20_000_000
    tracemalloc.stop()
