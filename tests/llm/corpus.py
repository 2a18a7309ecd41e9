"""Small synthetic test corpora and pure-Python reference implementations of the text processing."""

import random
import re
from itertools import combinations

from pyspark.sql.functions import lit

from cohortkit.frames import create_local_df

SYLLABLES = "ba de fi go ku la me ni po ru sa té vo zü".split()
FUNCTION_WORDS = "the of and to in is that with".split()

# Column names the operators use internally, plus a dotted name that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key score carried signals found leaks label n_words kept node size digest shard slot record lot copy_no "
    "length block ids piece start offset sequence_id file payload timestamp chat end span system a.b"
).split()


def prose(seed, n_words):
    """Generate deterministic sentences that mix pseudowords with real function words."""
    rng, words = random.Random(seed), []
    for position in range(n_words):
        pseudoword = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        words.append(
            (rng.choice(FUNCTION_WORDS) if position % 3 == 0 else pseudoword)
            + "." * (position % 12 == 11)
        )
    return " ".join(words)


def replace_words(text, *positions, prefix="edit"):
    """Replace the words at the given positions with numbered placeholders."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r "),
    (904, "One"),
    (905, "ÉCOLE École école \x1f 漢字 😀 é İ ΣΑΣ <|endoftext|> it's\x00"),
    (906, prose("very long", 60_000)),
    (907, "x" * 20_000),
    (908, prose("repeated row", 40)),
    (908, prose("repeated row", 40)),
    (909, prose("same id", 30)),
    (909, prose("other text", 30)),
    (None, prose("no id", 35)),
    (None, None),
    (-3, prose("negative id", 25)),
    (2**62, prose("large id", 25)),
]


def documents(spark, rows):
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to expose column name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words_of(text, lower=False):
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def get_shingles(text, size):
    words = words_of(text, lower=True)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def find_similar_pairs(shingle_sets, threshold_pct):
    """Compare all pairs of sets and return the Jaccard similarity of each index pair that meets the threshold."""
    similarities = {}
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                similarities[i, j] = overlap / (len(left) + len(right) - overlap)
    return similarities


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_components(rows, shingle_size, threshold_pct):
    """Return each row's id, shingle count, and the smallest id in its connected component."""
    shingle_sets = [get_shingles(text, shingle_size) for _, text in rows]
    components = find_connected_components(
        range(len(rows)), find_similar_pairs(shingle_sets, threshold_pct)
    )
    min_ids = {
        node: min(
            (rows[i][0] for i in components[node] if rows[i][0] is not None),
            default=None,
        )
        for node in components
    }
    return [
        (doc_id, len(shingle_sets[node]), min_ids[node])
        for node, (doc_id, _) in enumerate(rows)
    ]
