"""Brute-force reference implementations of the corpus operators, using ``{id: content}`` dictionaries."""

import re
from collections import defaultdict
from itertools import combinations

import numpy as np

_BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while active_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def shingles(text: str | bytes | None, width: int = 5) -> frozenset:
    words = (text.encode() if isinstance(text, str) else text or b"").lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def similar_pairs(sets: dict, min_percent: int = 80) -> list[tuple]:
    inverted_index = defaultdict(list)
    for set_id in sorted(sets):
        for token in sets[set_id]:
            inverted_index[token].append(set_id)
    candidates = {
        pair
        for set_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(set_ids, 2)
    }
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in candidates)
    return [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap >= min_percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def duplicate_substring_masks(texts: dict, length: int = 50) -> dict:
    """Return a byte mask per text marking ``length``-byte substrings that occur in an earlier text."""
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        masks[doc_id] = np.zeros(len(data), bool)
        for i, window in enumerate(windows):
            if window in seen:
                masks[doc_id][i : i + length] = True
        seen.update(windows)
    return masks


def duplicate_ngram_masks(texts: dict, length: int) -> dict:
    """Return a byte mask per text marking ``length``-word n-grams that occur in an earlier text."""
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode().lower()
        words, spans = data.split(), [
            word.span() for word in re.finditer(rb"\S+", data)
        ]
        ngram_hashes = [
            hash(tuple(words[i : i + length])) for i in range(len(words) - length + 1)
        ]
        masks[doc_id] = np.zeros(len(data), bool)
        for i, ngram_hash in enumerate(ngram_hashes):
            if ngram_hash in seen:
                masks[doc_id][spans[i][0] : spans[i + length - 1][1]] = True
        seen.update(ngram_hashes)
    return masks


def duplicate_paragraph_masks(texts: dict, min_words: int = 20) -> dict:
    """Return a byte mask per text marking long lines whose near-duplicate cluster appears in an earlier text."""
    data = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    lines = (
        (doc_id, line)
        for doc_id in data
        for line in re.finditer(rb"\S([^\n]*\S)?", data[doc_id])
    )
    sets = {
        (doc_id, *line.span()): shingles(line[0])
        for doc_id, line in lines
        if len(line[0].split()) >= min_words
    }
    masks = {doc_id: np.zeros(len(data[doc_id]), bool) for doc_id in data}
    for (doc_id, start, end), (first_doc_id, _, _) in components(
        sets, similar_pairs(sets)
    ).items():
        masks[doc_id][start:end] = doc_id > first_doc_id
    return masks


def remove_masked_bytes(text: str | None, mask: np.ndarray) -> bytes:
    return np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes()


def mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def containment_scores(
    texts: dict, items: dict, min_percent: int = 80, width: int = 5
) -> dict:
    """Return the n-gram containment of each ``(doc_id, item_id)`` pair at or above ``min_percent``."""

    def extract_ngrams(text, n):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    scores = {}
    for n in range(1, width + 1):
        sets = {
            item_id: extract_ngrams(text, n)
            for item_id, text in items.items()
            if n == width or not extract_ngrams(text, n + 1)
        }
        sets = {item_id: ngrams for item_id, ngrams in sets.items() if ngrams}
        for doc_id in texts if sets else ():
            doc_ngrams = extract_ngrams(texts[doc_id], n)
            overlaps = {
                item_id: (len(ngrams & doc_ngrams), len(ngrams))
                for item_id, ngrams in sets.items()
            }
            scores |= {
                (doc_id, item_id): a / b
                for item_id, (a, b) in overlaps.items()
                if 100 * a >= min_percent * b
            }
    return scores


def similar_vector_pairs(vectors: dict, threshold: float = 0.95) -> list[tuple]:
    arrays = {
        vec_id: np.array(vector, float)
        for vec_id, vector in vectors.items()
        if vector is not None
    }
    normed = {
        vec_id: a / np.linalg.norm(a)
        for vec_id, a in arrays.items()
        if np.isfinite(a).all() and a.any()
    }
    pairs = combinations(sorted(normed), 2)
    return [
        (a, b)
        for a, b in pairs
        if len(normed[a]) == len(normed[b]) and normed[a] @ normed[b] >= threshold
    ]


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find email, IP address, card number and phone number spans using regular expressions."""

    def is_valid(kind, matched_text):
        digits = [int(character) for character in matched_text if character.isdigit()]
        if kind == "card":
            luhn_sum = sum(digits[::-2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return all(int(octet) <= 255 for octet in matched_text.split("."))
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in _BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )
