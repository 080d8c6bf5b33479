"""Pure-Python reference for the path-template tree and its weak labels, using default settings."""

import re
from collections import defaultdict
from statistics import mean, median
from urllib.parse import urlsplit

import regex

from scoreloom.llm.page_labels import SPAM_WORDS

MARKUP_PATTERNS = (
    "<script.*?</script>",
    "<style.*?</style>",
    "<!--.*?-->",
    "<[^<>]*>",
    r"&#?\w+;",
)


class ReferenceTree:
    """Path-template tree for all hosts, built level by level by rewriting the paths in place."""

    def __init__(self, labelled):
        rows = [(*parse_host_and_segments(url), label) for url, label in labelled]
        self.branches = {}
        for depth in range(max(len(path) for _, path, _ in rows)):
            active_rows = [row for row in rows if len(row[1]) > depth]
            nodes = defaultdict(lambda: defaultdict(list))
            for host, path, label in active_rows:
                nodes[host, *path[:depth]][path[depth]].append(label)
            self.branches |= {
                node: branch_names(children) for node, children in nodes.items()
            }
            for host, path, _ in active_rows:
                path[depth] = self.branches[host, *path[:depth]].get(path[depth], "*")
        self.templates = defaultdict(list)
        self.hosts = defaultdict(list)
        for host, path, label in rows:
            self.templates[host, "/".join(["", *path])].append(label)
            self.hosts[host].append(label)

    def totals(self):
        return {
            key: (len(labels), *count_labels(labels))
            for key, labels in self.templates.items()
        }

    def judge(self, url):
        """Return the URL's path template, purity score and allow/block verdict."""
        host, path = parse_host_and_segments(url)
        for depth, segment in enumerate(path):
            path[depth] = self.branches.get((host, *path[:depth]), {}).get(segment, "*")
        template = "/".join(["", *path])
        n_labels, n_bad = count_labels(self.templates.get((host, template), []))
        if not n_labels:
            return template, None, "allow"
        n_host_labels, n_host_bad = count_labels(self.hosts[host])
        purity = (n_bad + 2 * (n_host_bad + 2 * 0.1) / (n_host_labels + 2)) / (
            n_labels + 2
        )
        return template, purity, "block" if purity >= 0.8 else "allow"


def parse_host_and_segments(url):
    parts = urlsplit(url)
    return parts.netloc.lower(), re.findall(
        "[^/]+", re.sub("[0-9]+", "{n}", parts.path)
    )


def count_labels(labels):
    return len(labels) - labels.count(None), labels.count(True)


def branch_names(children):
    frequent_segments = {
        segment: count_labels(labels)
        for segment, labels in children.items()
        if len(labels) >= 5
    }
    names = {}
    for segment, (n, n_bad) in frequent_segments.items():
        peers = [
            (m, b)
            for m, b in frequent_segments.values()
            if m >= 5 and (2 * b > m) == (2 * n_bad > n)
        ]
        names[segment] = segment
        if n >= 5 and len(peers) > 1:
            median_rate = median(10_000 * b // m for m, b in peers) / 10_000
            mean_rate = (n_bad / n + median_rate) / 2
            variance = (
                mean_rate * (1 - mean_rate) * (1 / n + 1 / mean(m for m, _ in peers))
            )
            if (n_bad / n - median_rate) ** 2 <= 4 * variance:
                names[segment] = "{bad}" if 2 * n_bad > n else "{good}"
    return names


def reference_label(url, html):
    parts = urlsplit(url.lower())
    if set(regex.findall(r"\p{L}+", parts.netloc + parts.path)) & set(SPAM_WORDS):
        return True
    for pattern in MARKUP_PATTERNS:
        html = re.sub(pattern, " ", html, flags=re.S)
    characters = re.sub(r"\s", "", html, flags=re.A)
    letters = regex.findall(r"[\p{L}\p{M}]", html)
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", html)
    n_spam = sum(word in SPAM_WORDS for word in regex.findall(r"\p{L}+", html.lower()))
    return len(characters) >= 40 and (
        2 * len("".join(words)) < len(characters)
        or 2 * sum(map(str.isupper, letters)) > len(letters)
        or len(set(words)) ** 2 < len(words)
        or n_spam >= max(3, len(words) / 50)
    )
