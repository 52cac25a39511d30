"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from penumbra.runtime.frames import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id key row size count score lang_pred fingerprint digest node root doc spans length prefix"
    " content host path rule verdict draw label taken kept token_ids _text _salt _word _ids"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text, lang, source)`` rows; the last two are optional."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_small_dataframe(spark, padded_rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(nodes, is_linked):
    """Map each node to the set of nodes in its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for left in components:
        for right in components:
            if components[left] is not components[right] and is_linked(left, right):
                components[left] |= components[right]
                components.update(dict.fromkeys(components[right], components[left]))
    return components


EDGE_CASE_ROWS = [
    (1, None, "aa", "a"),
    (2, "", "aa", None),
    (3, " \t\n\x0b\x0c\r", None, "b"),
    (4, "one", "aa", "a"),
    (5, generate_text(1, 60), "aa", "a"),
    (5, generate_text(1, 60), "aa", "a"),
    (5, generate_text(2, 60), "aa", "b"),
    (6, generate_text(1, 60).replace(" ", " \n"), None, None),
    (None, generate_text(1, 60), "aa", "b"),
    (None, generate_text(3, 50), "aa", "Z"),
    (None, None, None, None),
    (-7, "12 345 !!! \u00a0 \x00", "bb", "é"),
    (2**62, generate_text(4, 80, "αβγδεζ😀漢ÀB\u2003"), "bb", "b"),
    (9, generate_text(5, 40_000), "aa", "a"),
    (10, "again " * 3000, "aa", "b"),
    (11, "x" * 50_000, "aa", "b"),
]
