"""Synthetic test texts and reference implementations of tokenization and connected components."""

import re

from tests.helpers import table

SYLLABLES = "an ber cho del en fa gin ho is jo ka lum mi nor o pra qui ret su the ul vo wen".split()


def random_prose(rng, n_words):
    """Generate random pseudo-words with a compression ratio similar to natural text."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def documents(spark, texts):
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return table(spark, list(enumerate(texts)), "doc_id bigint, text string")


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted([components[a], components[b]], key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(members) for node, members in components.items()}
