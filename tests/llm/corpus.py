"""Small test corpora and pure-Python reference implementations shared by the operator tests."""

import random
import re

from pyspark.sql import functions as F

from tests.support import make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
CONFLICTING_COLUMN_NAMES = """
    row document first size score shard slot draw fingerprint position lines kept start end value
    kind token_ids n_tokens host path node copies cell queue weight _salt _range learned_spans
""".split()


def generate_text(seed, num_words, vocab_size=3000):
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    words = (_make_word(rng.randrange(vocab_size)) for _ in range(num_words))
    return (
        " ".join(word + "." * (rng.random() < 0.1) for word in words).rstrip(".") + "."
    )


def _make_word(word_id):
    syllables = ("ba", "de", "ki", "lo", "mu", "ne", "pa", "ri", "so", "tu")
    return "".join(syllables[int(digit)] for digit in str(word_id))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Three SHORT words",
    "It's 12 o'clock; they'll say we've GONE.\n\nIt's 12 o'clock; they'll say we've GONE.\n",
    "\ufeffÄÖÜ İß naïve e\u0301 数字１２３ 🙂🙂 \u00a0nbsp\u2003em\x85next\x1cfile\x00nul",
    "before<|endoftext|> after <|endoftext|><|endoftext|>\n\n<|endoftext",
    "again " * 3000,
    "x" * 70_000 + " " * 40_000 + "7" * 50_000,
    generate_text("long", 40_000),
]


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    schema = "doc_id long, text string, source string"
    return make_df(spark, schema, [(*row, "web")[:3] for row in rows]).repartition(3)


def with_conflicting_columns(df):
    """Add columns whose names collide with those the operators use internally."""
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def connected_component_ids(ids, has_edge):
    """Return the smallest non-null ID in each index's connected component.

    ``has_edge(i, j)`` tells whether indices ``i`` and ``j`` are adjacent.
    """
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            component = [start]
            for node in component:
                component += [
                    j
                    for j in range(len(ids))
                    if has_edge(node, j) and j not in component
                ]
            non_null_ids = (ids[node] for node in component if ids[node] is not None)
            component_ids |= dict.fromkeys(component, min(non_null_ids, default=None))
    return [component_ids[index] for index in range(len(ids))]
