"""Brute-force reference implementations of the corpus operators in plain Python."""

import base64
import hashlib
import re
import string
from collections import Counter
from itertools import combinations, groupby
from pathlib import Path

import tiktoken

from fieldtally.llm.bpe import SPLIT_PATTERN

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def make_tiktoken_encoding(ranks: dict[bytes, int] | str) -> tiktoken.Encoding:
    if isinstance(ranks, str):
        lines = map(bytes.split, Path(ranks).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def find_flagged_spans(flags: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(indices)
        for is_set, indices in groupby(range(len(flags)), flags.__getitem__)
        if is_set
    )
    return [(indices[0], indices[-1] + 1) for indices in runs]


def find_pattern_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in _SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def match_url_rule(
    url: str | None, rules: list[tuple[str, str, str]]
) -> tuple[str, str, str | None, str | None]:
    """Return the URL's host and path, the longest matching rule, and that rule's verdict."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.translate(_TO_LOWER)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        host,
        path,
        best_rule and best_rule[0] + best_rule[1],
        best_rule and best_rule[2],
    )


def compute_contamination(
    texts: list[str | None], items: list[tuple], ngram_size: int = 10
) -> list[dict]:
    ngram_index = {}
    for item_id, text in items:
        words = _ALPHANUMERIC_WORD.findall((text or "").translate(_TO_LOWER))
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )

    def scan_document(text: str) -> dict:
        matches = list(_ALPHANUMERIC_WORD.finditer(text.translate(_TO_LOWER)))
        words = [match[0] for match in matches]
        is_hit = [False] * len(matches)
        item_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + width])):
                    is_hit[start : start + width] = [True] * width
                    item_ids |= matched_ids
        spans = [
            {"start": matches[first].start(), "end": matches[stop - 1].end()}
            for first, stop in find_flagged_spans(is_hit)
        ]
        item_ids = sorted(item_ids - {None})
        return {
            "n_words": len(words),
            "n_hit": sum(is_hit),
            "item_ids": item_ids,
            "removal_spans": spans,
        }

    return [scan_document(text or "") for text in texts]


def find_repeated_spans(texts: list[str | None], length: int) -> list[dict]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[pos : pos + length])
        for data in encoded_texts
        for pos in range(len(data) - length + 1)
    )

    def scan_document(data: bytes) -> dict:
        removal_mask = [False] * len(data)
        for pos in range(len(data) - length + 1):
            if window_counts[hash(data[pos : pos + length])] > 1:
                removal_mask[pos : pos + length] = [True] * length
        return {
            "repeat_spans": [
                {"start": start, "end": end}
                for start, end in find_flagged_spans(removal_mask)
            ],
            "kept_bytes": bytes(
                value for value, is_removed in zip(data, removal_mask) if not is_removed
            ),
        }

    return list(map(scan_document, encoded_texts))


def rule_counts(text: str | None) -> dict:
    text = text or ""
    words = _WORD.findall(text)
    lines = list(filter(_WORD.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    }


def shingles(text: str | None) -> set:
    words = _WORD.findall((text or "").translate(_TO_LOWER))
    return {
        " ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def cluster_near_duplicates(rows: list[tuple]) -> list[dict]:
    shingle_sets = [shingles(text) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        {
            "n_shingles": len(doc_shingles),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for (doc_id, _), doc_shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]
