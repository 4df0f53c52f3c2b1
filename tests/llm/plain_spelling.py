"""Brute-force reference implementation of spelling variants that enumerates every single-character edit."""

from collections.abc import Mapping


def reference_variants(counts: Mapping[str, int], ratio: int = 10) -> list[tuple]:
    """Return sorted (word, form, root, n, n_near, form_n) rows."""
    alphabet = set("".join(counts))

    def find_neighbours(word: str) -> set[str]:
        splits = [(word[:index], word[index:]) for index in range(len(word) + 1)]
        edits = {
            head + inserted + tail[n_deleted:]
            for head, tail in splits
            for inserted in ["", *alphabet]
            for n_deleted in (0, 1)
        }
        return {edit for edit in edits if edit in counts} - {word}

    neighbours = {word: find_neighbours(word) for word in counts}
    forms = {}
    for word, candidates in neighbours.items():
        most_frequent = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if most_frequent is not None and counts[most_frequent] >= ratio * counts[word]:
            forms[word] = most_frequent

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )
