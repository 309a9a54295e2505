"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from itertools import combinations

import xxhash

CREDENTIAL_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PERSONAL_DATA_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(digits(match)) <= 15,
    ),
}


def digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def passes_luhn(card_digits: list[int]) -> bool:
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(
            doubled[digit] if i % 2 else digit
            for i, digit in enumerate(card_digits[::-1])
        )
        % 10
        == 0
    )


def spans(rules: dict, text: str | None) -> list[tuple[str, int, int]]:
    matched_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(matched_spans, key=lambda span: span[1])


def summarize_spans(rules: dict, text: str | None) -> tuple:
    matched_spans = spans(rules, text)
    digest = hashlib.sha256(
        ",".join(":".join(map(str, span)) for span in matched_spans).encode()
    ).hexdigest()
    return *(sum(span[0] == kind for span in matched_spans) for kind in rules), digest


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            smaller, larger = sorted(
                (component_by_node[src], component_by_node[dst]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in component_by_node.items()}


def hamming_components(fingerprints: list[int], max_distance: int) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return components(fingerprints, edges)


def greedy_string_tiling(
    item: list, document: list, min_length: int
) -> list[tuple[int, int, int]]:
    item, document, tiles = list(item), list(document), []
    while True:
        longest_match = (0, 0, 0)
        for item_pos, token in enumerate(item):
            for doc_pos in (
                i for i, doc_token in enumerate(document) if doc_token == token
            ):
                length = 0
                while (
                    item[item_pos + length : item_pos + length + 1]
                    == document[doc_pos + length : doc_pos + length + 1]
                    != []
                ):
                    length += 1
                if length > longest_match[2]:
                    longest_match = (item_pos, doc_pos, length)
        item_pos, doc_pos, length = longest_match
        if length < min_length:
            return tiles
        tiles.append(longest_match)
        item[item_pos : item_pos + length], document[doc_pos : doc_pos + length] = [
            object()
        ] * length, [object()] * length


def coverage(item: str, document: str | None, min_length: int = 5) -> float:
    item_words, doc_words = (
        re.findall(r"[^\W_]+", (text or "").lower()) for text in (item, document)
    )
    ngrams = [
        set(zip(*(words[offset:] for offset in range(min_length))))
        for words in (item_words, doc_words)
    ]
    if ngrams[0].isdisjoint(ngrams[1]):
        return 0.0
    return sum(
        length
        for _, _, length in greedy_string_tiling(item_words, doc_words, min_length)
    ) / len(item_words)


def remove_duplicate_line_runs(
    texts: list[str | None], min_lines: int, min_words: int
) -> list[str | None]:
    """Remove duplicate runs of lines. Checking up to `2 * min_lines` lines suffices, as such runs cover longer ones."""
    seen_runs, cleaned_texts = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for first in range(len(nonblank_indices)):
            for last in range(first, min(len(nonblank_indices), first + 2 * min_lines)):
                run = tuple(
                    lines[i].strip() for i in nonblank_indices[first : last + 1]
                )
                if len(run) >= min_lines or len(" ".join(run).split()) >= min_words:
                    if run in seen_runs:
                        removed.update(
                            range(nonblank_indices[first], nonblank_indices[last] + 1)
                        )
                    seen_runs.add(run)
        removed.update(
            i
            for a, b in zip(nonblank_indices, nonblank_indices[1:])
            if {a, b} <= removed
            for i in range(a, b)
        )
        cleaned_texts.append(
            text and "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return cleaned_texts
