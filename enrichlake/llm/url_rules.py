"""Allow and block rules for web addresses.

Rules form a trie over reversed host labels; each host node holds a trie over path segments. The trie
is broadcast and every address walks it once. A rule (host, path) fits its host and all subdomains when
the address's path starts with the rule's path, which may end inside a segment. Of the rules that fit,
the longest (host and path together) decides; of equally long ones the longer host, then block.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, str, str]  # verdict, host, path

MAX_RULE_CHARS = 64_000_000
RESULT = "host string, path string, rule string, verdict string"


class Node:
    __slots__ = ("children", "paths", "here", "tails", "lengths")

    def __init__(self):
        self.children: dict[str, Node] = {}
        self.paths: Node | None = None  # of a host node: root of its path trie
        self.here: tuple | None = None  # of a host node: a rule without a path
        self.tails: dict[str, tuple] = {}  # of a path node: rules by the last, possibly unfinished segment
        self.lengths: tuple[int, ...] = ()

    def child(self, label: str) -> Node:
        return self.children.setdefault(label, Node())


def build_trie(rules: Iterable[Rule]) -> Node:
    """Trie of (verdict, host, path) rules; a path is empty or starts with a slash."""
    root, size = Node(), 0
    for verdict, host, path in rules:
        if verdict not in ("allow", "block") or not host or (path and path[0] != "/"):
            raise ValueError(f"not a rule: {(verdict, host, path)}")
        size += len(host) + len(path)
        if size > MAX_RULE_CHARS:
            raise ValueError(f"rules exceed {MAX_RULE_CHARS} characters, the most that is broadcast")
        found = (len(host) + len(path), len(host), verdict == "block", host + path, verdict)
        node = root
        for label in reversed(ascii_lower(host).split(".")):
            node = node.child(label)
        if not path:
            node.here = max(filter(None, (node.here, found)))
            continue
        node.paths = node.paths or Node()
        node = node.paths
        *whole, tail = path[1:].split("/")
        for segment in whole:
            node = node.child(segment)
        node.tails[tail] = max(filter(None, (node.tails.get(tail), found)))
        node.lengths = tuple(sorted({*node.lengths, len(tail)}))
    return root


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path): the host follows the first ``://``; without one, or for null, both are empty."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match("[^/?#]*", rest)[0]
    return ascii_lower(host), re.match("[^?#]*", rest[len(host) :])[0]


def longest_rule(root: Node, host: str, path: str) -> tuple | None:
    best, node = None, root
    segments = path[1:].split("/") if path[:1] == "/" else []
    for label in reversed(host.split(".")):
        node = node.children.get(label)
        if node is None:
            break
        found = [node.here]
        at = node.paths
        for segment in segments:
            if at is None:
                break
            found += [at.tails.get(segment[:n]) for n in at.lengths if n <= len(segment)]
            at = at.children.get(segment)
        best = max(filter(None, (best, *found)), default=None)
    return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with a struct column ``judged``: host, path, rule and verdict of each address.

    ``rule`` is null and ``verdict`` is ``default`` where no rule fits, as for a null or malformed
    address. An existing column ``judged`` is replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf(RESULT)
    def judge(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for value in urls:
            host, path = split_url(value)
            rule = longest_rule(trie.value, host, path)
            rows.append((host, path, rule[3] if rule else None, rule[4] if rule else default))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    return pages.withColumn("judged", judge(F.col(url)))
