"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def jaccard(left, right):
    return Fraction(len(left & right), len(left | right))


def compute_base_counts(text):
    """Count words, word characters, symbols, duplicate lines and words covered by repeated trigrams."""
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def build_shingles(text, width):
    words = tokenize(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def find_similar_pairs(sets, threshold):
    """Yield the index pairs (i, j), with i < j, of sets whose exact Jaccard similarity meets the threshold."""
    inverted_index = defaultdict(list)
    threshold = Fraction(str(threshold))
    for j, members in enumerate(sets):
        for i, overlap in Counter(
            i for member in members for i in inverted_index[member]
        ).items():
            if (
                overlap * threshold.denominator
                >= (len(members) + len(sets[i]) - overlap) * threshold.numerator
            ):
                yield i, j
        for member in members:
            inverted_index[member].append(j)


def label_connected_components(ids, edges):
    """Return the smallest id in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{i} for i in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [min(ids[node] for node in component) for component in components]


def remove_near_duplicate_lines(texts, threshold):
    """Return the texts in order, dropping each line that is a near-duplicate of an earlier line."""
    lines = [
        (doc_idx, line)
        for doc_idx, text in enumerate(texts)
        for line in text.split("\n")
    ]
    duplicate_indices = {
        j
        for _, j in find_similar_pairs(
            [set(tokenize(line)) for _, line in lines], threshold
        )
    }
    lines_by_doc = defaultdict(list)
    for line_idx, (doc_idx, line) in enumerate(lines):
        if line_idx not in duplicate_indices:
            lines_by_doc[doc_idx].append(line)
    return ["\n".join(lines_by_doc[doc_idx]) for doc_idx in range(len(texts))]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def group_spelling_variants(counts):
    """Map each word to (canonical form, root, count, neighbour count, form count) by enumerating all single edits."""
    alphabet = set("".join(counts))

    def find_neighbours(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            head + char + tail[skip:]
            for head, tail in splits
            for char in ("", *alphabet)
            for skip in (0, 1)
        }
        return sorted(
            (edits & counts.keys()) - {word},
            key=lambda candidate: (-counts[candidate], candidate),
        )

    neighbours = {word: find_neighbours(word) for word in counts}
    forms = {
        word: ranked[0]
        for word, ranked in neighbours.items()
        if ranked and counts[ranked[0]] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return {
        word: (
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    }
